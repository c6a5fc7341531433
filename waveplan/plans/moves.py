"""Preparing the moves themselves: how long a wave copies, what blocks a mailbox, when permissions can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import eq_ci, fold, fold_trim
from waveplan.operators.calendar import after_smaller_waves, calendar, hours_for
from waveplan.operators.filters import ONPREM_ORG, onprem_mailbox_rows
from waveplan.operators.graph import between_users, min_wave
from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.plans.delegation import mutual_delegations_from
from waveplan.plans.directory import active_cloud_users, cloud_match_report_from, proxy_address_conflicts_from
from waveplan.plans.mailboxes import cloud_twin_gaps_from
from waveplan.plans.waves import mailbox_places, user_wave_pairs
from waveplan.session import cut_lineage, job_warehouse
from waveplan.sources.staging import VersionedTable
from waveplan.sources.tables import Tables

RIGHTS = ("FullAccess", "SendAs", "SendOnBehalf")


def copies_on_servers(users: DataFrame, stats_staging: DataFrame, databases: DataFrame) -> DataFrame:
    """What each user (``_uk``) has on each server: the number of mailbox and archive ``copies``, their ``bytes`` and ``items``."""
    server = databases.select(fold("Name").alias("_db"), "Server")
    held = (stats_staging.join(server, fold(stats_staging["DatabaseName"]) == server["_db"], "left")
            .groupBy(fold_trim("MailboxGuid").alias("_mg"), "Server")
            .agg(F.count(F.lit(1)).alias("copies"), F.sum("TotalItemSizeInBytes").alias("bytes"),
                 F.sum("ItemCount").alias("items")))
    boxes = F.array_distinct(F.array(fold_trim("msExchMailboxGUID"), fold_trim("msExchArchiveGUID")))
    return (users.select(fold_trim("ObjectGUID").alias("_uk"), F.explode(boxes).alias("_mg")).join(held, "_mg")
            .groupBy("_uk", "Server").agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("copies", "bytes", "items")]))


def move_window_estimate_from(waves: DataFrame, users: DataFrame, stats_staging: DataFrame, databases: DataFrame,
                              rates: DataFrame) -> DataFrame:
    """Per wave, the hours that its slowest database server takes to copy the members' mailboxes and archives.

    Servers copy side by side. A server is held up by its bytes or its items,
    whichever takes longer; one without a measured byte rate is left out, and
    its bytes are reported as ``unrated_bytes``.
    """
    members = user_wave_pairs(users, waves).where(F.col("Wave").isNotNull())
    per_server = (members.join(copies_on_servers(users, stats_staging, databases), "_uk").groupBy("Wave", "Server")
                  .agg(*[F.sum(c).alias(c) for c in ("copies", "bytes", "items")])
                  .join(rates.select("Server", "BytesPerHour", "ItemsPerHour"), "Server", "left"))
    hours = hours_for(F.col("bytes"), F.col("items"), F.col("BytesPerHour"), F.col("ItemsPerHour"))
    slowest = F.min(F.when(F.col("hours").isNotNull(), F.struct((-F.col("hours")).alias("less"), "Server")))
    totals = (per_server.withColumn("hours", hours).groupBy("Wave")
              .agg(*[F.sum(c).alias(c) for c in ("copies", "bytes", "items")], slowest.alias("slowest"),
                   F.sum(F.when(F.col("hours").isNull(), F.col("bytes"))).alias("unrated_bytes")))

    def count(column: str, name: str):
        return F.coalesce(column, F.lit(0)).cast("bigint").alias(name)

    return waves.select("Wave").distinct().join(totals, "Wave", "left").select(
        "Wave", count("copies", "copies"), count("bytes", "total_bytes"), count("items", "total_items"),
        (-F.col("slowest.less")).alias("hours"), F.col("slowest.Server").alias("slowest_server"),
        count("unrated_bytes", "unrated_bytes"))


def move_window_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, ONPREM_ORG)
    return move_window_estimate_from(t.wave_members, t.user_master, stats, t.mail_databases, t.copy_rates)


NIGHT_HOURS = 8.0


def move_calendar_from(waves: DataFrame, users: DataFrame, recipients: DataFrame, stats_staging: DataFrame, databases: DataFrame,
                       rates: DataFrame, window: float = NIGHT_HOURS) -> DataFrame:
    """A night for every planned mailbox that is still on premises, wave after wave, within every server's ``window`` of hours.

    A mailbox too large for any night has its servers to itself for one.
    """
    waiting = mailbox_places(recipients).where("onprem").select("_uk")
    members = (user_wave_pairs(users, waves).where(F.col("Wave").isNotNull()).groupBy("_uk").agg(F.min("Wave").alias("Wave"))
               .join(waiting, "_uk", "left_semi"))
    nights = cut_lineage(calendar(members, copies_on_servers(users, stats_staging, databases), rates, window))
    return after_smaller_waves(nights).select("Wave", F.col("_uk").alias("ObjectGUID"), "night", "hours")


def move_calendar(spark: SparkSession, base_dir: str, window: float = NIGHT_HOURS, warehouse: str | None = None) -> DataFrame:
    """The move calendar, stored as a new version of the ``move_calendar`` table.

    Its ``waves`` folder reports each wave's first and last night.
    """
    t = Tables(spark, base_dir)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, ONPREM_ORG)
    nights = move_calendar_from(t.wave_members, t.user_master, t.recipients, stats, t.mail_databases, t.copy_rates, window)
    table = VersionedTable(spark, "move_calendar", warehouse or job_warehouse(spark, base_dir, "move_calendar"))

    def report(path: str) -> None:
        (spark.read.parquet(f"{path}/data").groupBy("Wave").agg(F.min("night").alias("first_night"), F.max("night").alias("last_night"))
         .write.mode("errorifexists").parquet(f"{path}/waves"))

    return table.read(version=table.write(nights, before_commit=report))


def user_move_blockers_from(waves: DataFrame, users: DataFrame, recipients: DataFrame, directory_users: DataFrame,
                            cloud_users: DataFrame, grants: DataFrame) -> DataFrame:
    """What would block the move of every planned on-premises mailbox, as a list of codes for each wave it is in."""
    boxes = (onprem_mailbox_rows(recipients).groupBy(fold_trim("Guid").alias("u"))
             .agg(F.max(eq_ci("RecipientTypeDetails", "UserMailbox")).alias("personal")))
    planned = waves.select(fold_trim("ObjectGUID").alias("u"), "Wave").distinct()
    known = users.select(fold_trim("ObjectGUID").alias("u")).distinct()

    shared_address = (proxy_address_conflicts_from(directory_users)
                      .select(F.explode("object_guids").alias("g")).select(fold_trim("g").alias("u")))
    odd_twin = cloud_twin_gaps_from(recipients).select(fold_trim("Guid").alias("u"))
    licensed = (active_cloud_users(cloud_users).groupBy(F.col("ImmutableId").alias("anchor"))
                .agg(F.max("IsLicensed").alias("licensed")))
    cloud = (cloud_match_report_from(directory_users, cloud_users).join(licensed, "anchor", "left")
             .groupBy(fold_trim("ObjectGUID").alias("u"))
             .agg(F.max(F.col("status") == "matched").alias("matched"), F.max("licensed").alias("licensed")))
    pairs = mutual_delegations_from(grants, users, waves)
    partners = (pairs.select(F.col("user_a").alias("u"), F.col("user_b").alias("partner"))
                .unionByName(pairs.select(F.col("user_b").alias("u"), F.col("user_a").alias("partner"))))
    split = (partners.join(planned, "u")
             .join(planned.withColumnRenamed("u", "partner"), ["partner", "Wave"], "left_anti").select("u", "Wave"))

    def marked(rows: DataFrame, code: str) -> DataFrame:
        return rows.distinct().withColumn(code, F.lit(True))

    matched = F.coalesce("matched", F.lit(False))
    checks = (planned.join(known, "u", "left_semi").join(boxes, "u")
              .join(marked(shared_address, "address_conflict"), "u", "left")
              .join(marked(odd_twin, "cloud_twin"), "u", "left").join(cloud, "u", "left")
              .join(marked(split, "split_delegate"), ["u", "Wave"], "left")
              .withColumns({"cloud_user": ~matched, "licence": matched & F.col("personal") & ~F.col("licensed")}))
    codes = ("address_conflict", "cloud_twin", "cloud_user", "licence", "split_delegate")
    return checks.select("Wave", F.col("u").alias("ObjectGUID"), F.array_compact(
        F.array(*[F.when(F.col(c), F.lit(c)) for c in codes])).alias("blockers"))


def user_move_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_move_blockers_from(t.wave_members, t.user_master, t.recipients, t.directory_users, t.cloud_users, t.grants)


def permission_cutover_schedule_from(grants: DataFrame, users: DataFrame, waves: DataFrame, recipients: DataFrame,
                                     org: str = ONPREM_ORG) -> DataFrame:
    """For every delegation, the wave that separates its two mailboxes and the one after which both are in the cloud."""
    right = F.coalesce(*[F.when(eq_ci("PermissionType", r), r) for r in RIGHTS])
    held = (grants.select(fold_trim("TargetObjectGUID").alias("t"), fold_trim("TrusteeObjectGUID").alias("r"),
                          right.alias("PermissionType"))
            .where((F.col("t") != F.col("r")) & F.col("PermissionType").isNotNull()).distinct())
    moved = (recipients.where(eq_ci("SourceOrganization", org) & F.lower("RecipientTypeDetails").startswith("remote"))
             .select(fold_trim("Guid").alias("_k")).distinct().withColumn("moved", F.lit(True)))
    ends = min_wave(waves).join(moved, "_k", "full_outer").select(
        "_k", F.coalesce("moved", F.lit(False)).alias("moved"), F.when(F.col("moved").isNull(), F.col("Wave")).alias("wave"))

    def end(key: str) -> DataFrame:
        return ends.select(F.col("_k").alias(key), F.col("moved").alias(f"{key}_moved"), F.col("wave").alias(f"{key}_wave"))

    j = between_users(held, users).join(end("t"), "t", "left").join(end("r"), "r", "left")
    t_moved, r_moved = (F.coalesce(f"{k}_moved", F.lit(False)) for k in "tr")
    status = (F.when(t_moved & r_moved, "done")
              .when((~t_moved & F.col("t_wave").isNull()) | (~r_moved & F.col("r_wave").isNull()), "unplanned")
              .when(~t_moved & ~r_moved & (F.col("t_wave") == F.col("r_wave")), "together").otherwise("split"))
    both_to_move = (F.col("status") == "split") & ~t_moved & ~r_moved
    return j.withColumn("status", status).select(
        F.col("t").alias("target_guid"), F.col("r").alias("trustee_guid"), "PermissionType", "status",
        F.when(both_to_move, F.least("t_wave", "r_wave")).alias("split_wave"),
        F.when(F.col("status").isin("together", "split"), F.greatest("t_wave", "r_wave")).alias("restore_wave"))


def permission_cutover_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return permission_cutover_schedule_from(t.grants, t.user_master, t.wave_members, t.recipients)
