"""Wave plan jobs and wave reports.

Edits write the new plan as a new version of the ``wave_plan`` table, keeping
the old one, with rejected requests stored beside it. Reports count members
per wave; a user in two waves counts in both, and users without a wave form
the row whose Wave is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import eq_ci, fold_trim
from waveplan.operators import waves as edits_ops
from waveplan.operators.filters import (
    CLOUD_ORG, DELEGATE_RIGHTS, ONPREM_ORG, cloud_recipients, delegate_grants, onprem_mailbox_rows,
    user_accounts,
)
from waveplan.operators.graph import pick_most_voted
from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.schemas import raw_schema
from waveplan.session import job_warehouse
from waveplan.sources.staging import VersionedTable, check_landed_columns, input_token
from waveplan.sources.tables import Tables, table_path

DEFAULT_REASSIGN_WAVE = "9.00"


def user_wave_pairs(users: DataFrame, waves: DataFrame) -> DataFrame:
    """Distinct (``_uk``, Wave) of master users; Wave NULL for users with no row.

    GUIDs are compared trimmed and ignoring case; rows of unknown GUIDs drop out.
    """
    u = users.select(fold_trim("ObjectGUID").alias("_uk")).distinct()
    w = waves.select(fold_trim("ObjectGUID").alias("_uk"), "Wave").distinct()
    return u.join(w, "_uk", "left")


# ----------------------------------------------------------------- edit jobs

class PlanJob:
    """One edit of the wave plan: the plan it starts from, the requests still to apply, and the new version.

    The plan is the one last published in the warehouse, or the landed one at first. Each
    version keeps the numbers of the requests it applied, so no later job in
    the same warehouse applies them again.
    """

    def __init__(self, spark: SparkSession, base_dir: str, job: str, params: tuple, warehouse: str | None):
        # A renamed column would read as NULL, and every request would count as rejected for good.
        check_landed_columns(spark, base_dir, "wave_members", "wave_edits")
        tables = Tables(spark, base_dir)
        self.table = VersionedTable(spark, "wave_plan", warehouse or job_warehouse(spark, base_dir, job))
        self.token = input_token(spark, [table_path(base_dir, t) for t in ("wave_members", "wave_edits")], job, *params)
        published = self.table.read(raw_schema("wave_members"))
        self.plan = tables.wave_members if published is None else published
        applied = [f"{self.table.version_path(v)}/applied" for v in self.table.committed_versions()]
        self.requests = tables.wave_edits
        if applied:
            self.requests = self.requests.join(spark.read.parquet(*applied).distinct(), "edit_id", "left_anti")

    def write(self, plan: DataFrame, requests: DataFrame, commit: bool = True) -> int:
        """Write ``plan`` with the ``requests`` it took in, the rejected ones apart."""
        def beside(path: str) -> None:
            requests.select("edit_id").write.mode("errorifexists").parquet(f"{path}/applied")
            edits_ops.rejected_edits(requests).write.mode("errorifexists").parquet(f"{path}/rejected")

        return self.table.write(plan, token=self.token, before_commit=beside, commit=commit)

    def publish(self, plan: DataFrame, requests: DataFrame) -> DataFrame:
        return self.table.read(raw_schema("wave_members"), version=self.write(plan, requests))


def add_wave_members(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append valid 'add' requests to the plan; the result is written as a new version."""
    job = PlanJob(spark, base_dir, "add_wave_members", (), warehouse)
    adds = job.requests.where(F.lower(F.trim("action")) == "add")
    return job.publish(edits_ops.add_wave_members(job.plan, adds), adds)


def reassign_wave(spark: SparkSession, base_dir: str, wave=DEFAULT_REASSIGN_WAVE, guids: list[str] | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """Move the listed users (default: the GUIDs of 'set' requests) to ``wave``."""
    job = PlanJob(spark, base_dir, "reassign_wave", (str(wave), tuple(guids or ())), warehouse)
    sets = job.requests.where(F.lower(F.trim("action")) == "set")
    if guids is None:
        return job.publish(edits_ops.reassign_wave(job.plan, sets.select("ObjectGUID"), wave), sets)
    listed = spark.createDataFrame([(g,) for g in guids], "ObjectGUID string")
    return job.publish(edits_ops.reassign_wave(job.plan, listed, wave), sets.limit(0))


def apply_wave_edits(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Validate the request log and apply it in request order; rejected
    requests are written beside the new plan version."""
    job = PlanJob(spark, base_dir, "apply_wave_edits", (), warehouse)
    return job.publish(edits_ops.apply_wave_edits(job.plan, job.requests), job.requests)


# ----------------------------------------------------------------- reports

def _keyed_onprem(recipients: DataFrame, org: str) -> DataFrame:
    return onprem_mailbox_rows(recipients, org).withColumn("_uk", fold_trim("Guid"))


def user_mailbox_facts(users: DataFrame, recipients: DataFrame, stats_staging: DataFrame,
                       onprem_org: str = ONPREM_ORG, cloud_org: str = CLOUD_ORG) -> DataFrame:
    """One row per master user: mailbox flags, sizes and the disabled flag."""
    e = _keyed_onprem(recipients, onprem_org)
    twins = cloud_recipients(recipients, cloud_org).select(fold_trim("PrimarySmtpAddress").alias("_a")).distinct()
    twins = twins.withColumn("_twin", F.lit(True))
    e_flags = (e.join(twins, fold_trim(e["PrimarySmtpAddress"]) == twins["_a"], "left")
               .groupBy("_uk").agg(F.lit(True).alias("_has_e"),
                                   F.max(F.col("_twin").isNull()).alias("_e_without_twin")))
    sizes = (stats_staging.groupBy(fold_trim("MailboxGuid").alias("_mg"))
             .agg(F.sum("TotalItemSizeInBytes").alias("_bytes"), F.sum("ItemCount").alias("_items")))
    u = users.select(fold_trim("ObjectGUID").alias("_uk"), fold_trim("msExchMailboxGUID").alias("_mg"),
                     "enabled").dropDuplicates(["_uk"])
    return (u.join(e_flags, "_uk", "left").join(sizes, "_mg", "left")
            .select("_uk", F.coalesce("_has_e", F.lit(False)).alias("_has_e"),
                    F.coalesce("_e_without_twin", F.lit(False)).alias("_no_twin"),
                    F.coalesce("_bytes", F.lit(0)).cast("bigint").alias("_bytes"),
                    F.coalesce("_items", F.lit(0)).cast("bigint").alias("_items"),
                    (~F.coalesce(F.col("enabled"), F.lit(False))).alias("_disabled")))


def wave_summary_from(waves: DataFrame, users: DataFrame, recipients: DataFrame,
                      stats_staging: DataFrame) -> DataFrame:
    """Members, mailboxes, size, items, disabled members and members without
    a cloud twin, per wave (and for users with no wave)."""
    facts = user_mailbox_facts(users, recipients, stats_staging)
    j = user_wave_pairs(users, waves).join(facts, "_uk")
    return (j.groupBy("Wave")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count(F.when(F.col("_has_e"), 1)).alias("mailboxes"),
                 F.sum("_bytes").cast("bigint").alias("total_bytes"),
                 F.sum("_items").cast("bigint").alias("total_items"),
                 F.count(F.when(F.col("_disabled"), 1)).alias("disabled"),
                 F.count(F.when(F.col("_has_e") & F.col("_no_twin"), 1)).alias("no_cloud_twin")))


def wave_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, ONPREM_ORG)
    return wave_summary_from(t.wave_members, t.user_master, t.recipients, stats)


def _distinct_peers(grants: DataFrame, users: DataFrame, rights=DELEGATE_RIGHTS) -> tuple[DataFrame, DataFrame]:
    """Distinct (user, other user) pairs of delegate grants between known
    users: (target, trustee) and (trustee, target)."""
    known = users.select(fold_trim("ObjectGUID").alias("_k")).distinct()
    e = (delegate_grants(grants, rights)
         .select(fold_trim("TargetObjectGUID").alias("_t"), fold_trim("TrusteeObjectGUID").alias("_r"))
         .where(F.col("_t") != F.col("_r")).distinct())
    e = e.join(known.withColumnRenamed("_k", "_t"), "_t", "left_semi").join(
        known.withColumnRenamed("_k", "_r"), "_r", "left_semi")
    return e.select("_t", "_r"), e.select(F.col("_r").alias("_t"), F.col("_t").alias("_r"))


def unassigned_mailboxes_from(recipients: DataFrame, users: DataFrame, waves: DataFrame,
                              stats_staging: DataFrame, grants: DataFrame) -> DataFrame:
    """On-premises mailboxes of users with no wave, with size and delegation counts."""
    e = _keyed_onprem(recipients, ONPREM_ORG)
    per_user_e = e.groupBy("_uk").agg(F.min("PrimarySmtpAddress").alias("PrimarySmtpAddress"),
                                      F.min("RecipientTypeDetails").alias("RecipientTypeDetails"))
    planned = waves.select(fold_trim("ObjectGUID").alias("_uk"))
    u = (users.select(fold_trim("ObjectGUID").alias("_uk"), "userPrincipalName", "department",
                      fold_trim("msExchMailboxGUID").alias("_mg"))
         .join(planned, "_uk", "left_anti").join(per_user_e, "_uk"))
    sizes = stats_staging.groupBy(fold_trim("MailboxGuid").alias("_mg")).agg(
        F.sum("TotalItemSizeInBytes").alias("_bytes"))
    by_target, by_trustee = _distinct_peers(grants, users)
    delegates = by_target.groupBy(F.col("_t").alias("_uk")).agg(F.count(F.lit(1)).alias("delegates"))
    delegated_to = by_trustee.groupBy(F.col("_t").alias("_uk")).agg(F.count(F.lit(1)).alias("delegated_to"))
    zero = F.lit(0).cast("bigint")
    return (u.join(sizes, "_mg", "left").join(delegates, "_uk", "left").join(delegated_to, "_uk", "left")
            .select(F.col("_uk").alias("ObjectGUID"), "userPrincipalName", "PrimarySmtpAddress",
                    "RecipientTypeDetails", "department", F.coalesce("_bytes", zero).cast("bigint").alias("total_bytes"),
                    F.coalesce("delegates", zero).alias("delegates"),
                    F.coalesce("delegated_to", zero).alias("delegated_to")))


def unassigned_mailboxes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, ONPREM_ORG)
    return unassigned_mailboxes_from(t.recipients, t.user_master, t.wave_members, stats, t.grants)


def duplicate_wave_rows_from(waves: DataFrame, users: DataFrame) -> DataFrame:
    """Users whose plan rows repeat or place them in several waves."""
    known = users.select(fold_trim("ObjectGUID").alias("ObjectGUID")).distinct().withColumn("known", F.lit(True))
    per = (waves.groupBy(fold_trim("ObjectGUID").alias("ObjectGUID"))
           .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("Wave")).alias("waves"))
           .where(F.col("rows") > 1))
    return (per.join(known, "ObjectGUID", "left")
            .select("ObjectGUID", "rows", "waves",
                    F.when(F.size("waves") >= 2, "conflict").otherwise("repeat").alias("kind"),
                    F.coalesce("known", F.lit(False)).alias("known")))


def duplicate_wave_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return duplicate_wave_rows_from(t.wave_members, t.user_master)


def orphan_wave_members_from(waves: DataFrame, directory_users: DataFrame, users: DataFrame) -> DataFrame:
    """Plan rows whose GUID matches no user account of the directory snapshot."""
    accounts = user_accounts(directory_users).select(fold_trim("ObjectGUID").alias("_k"))
    master = users.select(fold_trim("ObjectGUID").alias("_k")).distinct().withColumn("in_master", F.lit(True))
    w = waves.withColumn("_k", fold_trim("ObjectGUID"))
    return (w.join(accounts, "_k", "left_anti").join(master, "_k", "left")
            .select("Wave", "ObjectGUID", F.coalesce("in_master", F.lit(False)).alias("in_master")))


def orphan_wave_members(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orphan_wave_members_from(t.wave_members, t.directory_users, t.user_master)


def mailbox_places(recipients: DataFrame, org: str = ONPREM_ORG) -> DataFrame:
    """Whether each recipient's (``_uk``) mailbox has moved (``moved``), or is still on premises (``onprem``)."""
    moved, mailbox = F.lower("RecipientTypeDetails").startswith("remote"), F.lower("RecipientType").contains("mailbox")
    return (recipients.where(eq_ci("SourceOrganization", org)).groupBy(fold_trim("Guid").alias("_uk"))
            .agg(F.coalesce(F.max(moved), F.lit(False)).alias("moved"), F.coalesce(F.max(mailbox), F.lit(False)).alias("onprem"))
            .withColumn("onprem", F.col("onprem") & ~F.col("moved")))


def migration_progress_by_wave_from(waves: DataFrame, users: DataFrame, recipients: DataFrame,
                                    org: str = ONPREM_ORG) -> DataFrame:
    """Members whose mailbox has moved, is still on premises, or has none, per wave."""
    j = user_wave_pairs(users, waves).join(mailbox_places(recipients, org), "_uk", "left")
    moved, onprem = F.coalesce("moved", F.lit(False)), F.coalesce("onprem", F.lit(False))
    agg = (j.groupBy("Wave")
           .agg(F.count(F.lit(1)).alias("members"), F.count(F.when(moved, 1)).alias("moved"),
                F.count(F.when(onprem, 1)).alias("on_premises"),
                F.count(F.when(~moved & ~onprem, 1)).alias("no_mailbox")))
    denom = F.col("moved") + F.col("on_premises")
    return agg.withColumn("moved_share", F.when(denom > 0, F.col("moved") / denom))


def migration_progress_by_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return migration_progress_by_wave_from(t.wave_members, t.user_master, t.recipients)


def move_status_summary_from(recipients: DataFrame) -> DataFrame:
    """Recipients per move batch and status in each organisation."""
    r = recipients.where(F.trim("MailboxMoveBatchName") != "")
    return (r.groupBy("SourceOrganization", "MailboxMoveBatchName", "MailboxMoveStatus")
            .agg(F.count(F.lit(1)).alias("recipients"),
                 F.count_distinct(F.lower("Guid")).alias("distinct_recipients")))


def move_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return move_status_summary_from(Tables(spark, base_dir).recipients)


def department_wave_mix_from(users: DataFrame, waves: DataFrame) -> DataFrame:
    """Users per department and wave, with each wave's share of the department."""
    dept = F.lower(F.trim("department"))
    u = users.select(fold_trim("ObjectGUID").alias("_uk"), F.when(dept != "", dept).alias("department"))
    pairs = u.join(user_wave_pairs(users, waves), "_uk")
    per = pairs.groupBy("department", "Wave").agg(F.count_distinct("_uk").alias("users"))
    totals = u.groupBy("department").agg(F.count_distinct("_uk").alias("_total"))
    return (per.join(totals, per["department"].eqNullSafe(totals["department"]))
            .select(per["department"], "Wave", "users", (F.col("users") / F.col("_total")).alias("share")))


def department_wave_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return department_wave_mix_from(t.user_master, t.wave_members)


def wave_plan_diff_from(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users whose plan rows differ between two plan versions.

    Rows are compared per user (GUID trimmed, ignoring case) as multisets of
    waves: 'added' when the user has rows only after, 'removed' when only
    before, 'moved' when both exist but differ. Unchanged users give no row.
    """
    def waves_of(plan: DataFrame, name: str) -> DataFrame:
        return (plan.groupBy(fold_trim("ObjectGUID").alias("ObjectGUID"))
                .agg(F.sort_array(F.collect_list("Wave")).alias(name)))

    j = waves_of(before, "waves_before").join(waves_of(after, "waves_after"), "ObjectGUID", "full_outer")
    change = (F.when(F.col("waves_before").isNull(), "added").when(F.col("waves_after").isNull(), "removed")
              .when(F.col("waves_before") != F.col("waves_after"), "moved"))
    return (j.select("ObjectGUID", "waves_before", "waves_after", change.alias("change"))
            .where(F.col("change").isNotNull()))


def wave_plan_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What applying the planners' request log would change in the wave plan."""
    t = Tables(spark, base_dir)
    return wave_plan_diff_from(t.wave_members, edits_ops.apply_wave_edits(t.wave_members, t.wave_edits))


def wave_plan_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who moved which user when: every wave the plan has given a user, with the request behind it."""
    t = Tables(spark, base_dir)
    return edits_ops.plan_history(t.wave_members, t.wave_edits)


def batch_wave_conflicts_from(batch_feed: DataFrame, waves: DataFrame) -> DataFrame:
    """Migration batches whose mailboxes the plan puts into different waves, and which of them to move to the wave most are in."""
    members = (batch_feed.where(F.col("BatchName").isNotNull()).select("BatchName", fold_trim("ObjectGUID").alias("_k")).distinct()
               .join(waves.select(fold_trim("ObjectGUID").alias("_k"), "Wave").distinct(), "_k", "left"))
    main = pick_most_voted(members.where(F.col("Wave").isNotNull()).groupBy("BatchName", "Wave").agg(F.count(F.lit(1)).alias("votes")),
                           "BatchName").select("BatchName", F.col("Wave").alias("main_wave"), F.col("votes").alias("in_main_wave"))
    in_other = F.when(F.col("Wave") != F.col("main_wave"), F.col("_k"))
    return (members.join(main, "BatchName").groupBy("BatchName", "main_wave", "in_main_wave")
            .agg(F.count_distinct("_k").alias("mailboxes"), F.sort_array(F.collect_set("Wave")).alias("waves"),
                 F.sort_array(F.collect_set(in_other)).alias("to_move"), F.count(F.when(F.col("Wave").isNull(), 1)).alias("unassigned"))
            .where(F.size("waves") >= 2)
            .select("BatchName", "mailboxes", "waves", "main_wave", "in_main_wave", "to_move", "unassigned"))


def batch_wave_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batch_wave_conflicts_from(t.batch_feed, t.wave_members)
