"""Permission feed reports: self-grants, unresolved and orphaned grants,
duplicates, the feed's profile, samples and group-derived permissions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import eq_ci, fold_trim
from waveplan.operators.filters import DELEGATE_RIGHTS, ONPREM_ORG, user_accounts
from waveplan.schemas import PERMISSION_COLUMNS
from waveplan.session import cut_lineage
from waveplan.sources.tables import Tables


def self_grants_from(grants: DataFrame) -> DataFrame:
    """Grants a mailbox holds on itself, per mailbox and right."""
    g = grants.where(fold_trim("TrusteeObjectGUID") == fold_trim("TargetObjectGUID"))
    return (g.groupBy(fold_trim("TargetObjectGUID").alias("ObjectGUID"), "PermissionType")
            .agg(F.count(F.lit(1)).alias("grant_rows")))


def self_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    return self_grants_from(Tables(spark, base_dir).grants)


def unresolved_trustees_from(grants: DataFrame, rights=DELEGATE_RIGHTS) -> DataFrame:
    """Per target, grants whose trustee resolved to no directory object."""
    g = grants.where(F.col("TrusteeObjectGUID").isNull())
    return (g.groupBy(F.lower("TargetObjectGUID").alias("TargetObjectGUID"))
            .agg(F.count(F.lit(1)).alias("unresolved_rows"),
                 F.count_distinct(fold_trim("TrusteeIdentity")).alias("distinct_identities"),
                 F.count(F.when(fold_trim("PermissionType").isin([r.lower() for r in rights]), 1))
                 .alias("delegate_rows"),
                 F.count(F.when(F.lower("TrusteeIdentity").startswith("s-1-"), 1)).alias("sid_rows")))


def unresolved_trustees(spark: SparkSession, base_dir: str) -> DataFrame:
    return unresolved_trustees_from(Tables(spark, base_dir).grants)


def known_objects(directory_users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Folded GUIDs of user accounts and recipients, one row each."""
    users = user_accounts(directory_users).select(fold_trim("ObjectGUID").alias("_known"))
    recips = recipients.select(fold_trim("Guid").alias("_known"))
    return users.unionByName(recips).where(F.col("_known").isNotNull()).distinct()


def orphan_grants_from(grants: DataFrame, directory_users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Grants whose target, or non-NULL trustee, is neither a user account nor a recipient."""
    # The GUIDs are few beside the grants, so they are looked up once each. A grant
    # without a GUID gets a key of its own that matches none: NULLs would all meet in one task.
    ends = grants.select(F.explode(F.array(fold_trim("TargetObjectGUID"), fold_trim("TrusteeObjectGUID"))).alias("_known"))
    gone = ends.where(F.col("_known").isNotNull()).distinct().join(known_objects(directory_users, recipients), "_known",
                                                                   "left_anti")
    gone = cut_lineage(gone)

    def key(column: str):
        return F.coalesce(fold_trim(column), F.concat(F.lit("none "), F.col("PermissionIdentity").cast("string")))

    j = (grants.withColumns({"_kt": key("TargetObjectGUID"), "_kr": key("TrusteeObjectGUID")})
         .join(gone.select(F.col("_known").alias("_kt"), F.lit(True).alias("_t_gone")), "_kt", "left")
         .join(gone.select(F.col("_known").alias("_kr"), F.lit(True).alias("_r_gone")), "_kr", "left"))
    t_missing = F.coalesce("_t_gone", fold_trim("TargetObjectGUID").isNull())
    r_missing = F.coalesce("_r_gone", F.lit(False))
    missing = (F.when(t_missing & r_missing, "both").when(t_missing, "target").when(r_missing, "trustee"))
    return (j.select("PermissionIdentity", "PermissionType", "TargetObjectGUID", "TrusteeObjectGUID",
                     "TrusteeIdentity", missing.alias("missing"))
            .where(F.col("missing").isNotNull()))


def orphan_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orphan_grants_from(t.grants, t.directory_users, t.recipients)


def duplicate_grants_from(grants: DataFrame) -> DataFrame:
    """Rows the feed delivered more than once (all 17 columns equal, NULL equal to NULL)."""
    return (grants.groupBy(*PERMISSION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_grants_from(Tables(spark, base_dir).grants)


def permission_mix_from(grants: DataFrame) -> DataFrame:
    """Grant, target and trustee counts per organisation, right and assignment."""
    return (grants.groupBy("SourceExchangeOrganization", "PermissionType", "AssignmentType")
            .agg(F.count(F.lit(1)).alias("grant_rows"),
                 F.count_distinct(F.lower("TargetObjectGUID")).alias("targets"),
                 F.count_distinct(F.lower("TrusteeObjectGUID")).alias("trustees"),
                 F.count(F.when(F.col("TrusteeObjectGUID").isNull(), 1)).alias("unresolved_rows")))


def permission_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return permission_mix_from(Tables(spark, base_dir).grants)


# Each of 2 ** 14 buckets: a relative standard deviation of 0.8 %. The sketch of a
# target with few trustees holds just their hashes, and grows with them.
TRUSTEE_SKETCH_BITS = 14


def approx_distinct_trustees_from(grants: DataFrame, sketch_bits: int = TRUSTEE_SKETCH_BITS) -> DataFrame:
    """Estimated distinct trustees per target, with exact grant rows.

    The sketch merges partially on every task, so a target holding a large
    share of the feed costs no more than any other.
    """
    return (grants.groupBy(F.lower("TargetObjectGUID").alias("TargetObjectGUID"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("TrusteeObjectGUID"), sketch_bits)),
                            F.lit(0)).alias("trustees_estimate"),
                 F.count(F.lit(1)).alias("grant_rows")))


def approx_distinct_trustees(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_trustees_from(Tables(spark, base_dir).grants)


def sample_grants_for_review_from(grants: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each grant row independently with probability ``fraction``.

    The same fraction applies to every right, so each right's sample is a
    Bernoulli sample of its rows. A row's draw is a hash of the seed and of its
    place in the landed files, so it does not depend on how these are split among tasks.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 53)) / float(1 << 53)
    return grants.where(draw < fraction).select(*PERMISSION_COLUMNS)


def sample_grants_for_review(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    return sample_grants_for_review_from(Tables(spark, base_dir).grants, fraction, seed)


def send_on_behalf_gaps_from(mailboxes: DataFrame, grants: DataFrame, recipients: DataFrame,
                             org: str = ONPREM_ORG) -> DataFrame:
    """Send-on-behalf delegates recorded on only one side: the mailbox or the feed."""
    mbx = mailboxes.where(eq_ci("SourceOrganization", org))
    mailbox_side = (mbx.select(fold_trim("Guid").alias("mailbox_guid"),
                               F.explode("GrantSendOnBehalfTo").alias("_n"))
                    .select("mailbox_guid", fold_trim("_n").alias("name"))
                    .where(F.col("name").isNotNull()).distinct())
    keys = mbx.select(fold_trim("Guid").alias("mailbox_guid")).distinct()
    sob = (grants.where(eq_ci("PermissionType", "SendOnBehalf"))
           .select(fold_trim("TargetObjectGUID").alias("mailbox_guid"), fold_trim("TrusteeObjectGUID").alias("_r"))
           .join(keys, "mailbox_guid", "left_semi").distinct())
    names = (recipients.where(eq_ci("SourceOrganization", org))
             .select(fold_trim("Guid").alias("_r"), fold_trim("Name").alias("name"))
             .where(F.col("name").isNotNull()))
    feed_side = sob.join(names, "_r").select("mailbox_guid", "name").distinct()
    both = (mailbox_side.withColumn("_m", F.lit(True))
            .join(feed_side.withColumn("_f", F.lit(True)), ["mailbox_guid", "name"], "full_outer"))
    side = F.when(F.col("_f").isNull(), "mailbox_only").when(F.col("_m").isNull(), "feed_only")
    return both.select("mailbox_guid", "name", side.alias("side")).where(F.col("side").isNotNull())


def send_on_behalf_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return send_on_behalf_gaps_from(t.mailboxes, t.grants, t.recipients)


def grant_hierarchy_roots_from(grants: DataFrame) -> DataFrame:
    """Root grant and depth of every inherited grant's parent chain.

    Pointer jumping: every open chain jumps to its ancestor's ancestor each
    round, so a chain of length L resolves in about log2(L) rounds, each one
    shuffle. A chain through an identity whose rows name two different
    parents is NULL;
    a chain still open after enough rounds to cross every identity loops
    back on itself and is NULL as well.
    """
    edges = grants.select(F.col("PermissionIdentity").alias("p"),
                          F.col("ParentPermissionIdentity").alias("q")).distinct()
    # A row with a NULL parent names no parent; two different non-NULL
    # parents make the identity ambiguous.
    nodes = (edges.groupBy("p")
             .agg(F.count_distinct("q").alias("_nq"), F.max("q").alias("parent"))
             .select("p", "parent", (F.col("_nq") > 1).alias("conflict")))
    nodes = cut_lineage(nodes)
    kinds = nodes.select(F.col("p").alias("a"),
                         F.when(F.col("conflict"), "bad").when(F.col("parent").isNull(), "root")
                         .otherwise("link").alias("_kind"))
    # State of every identity with a non-NULL parent: current ancestor a,
    # steps taken d, and status open / done / bad.
    state = (nodes.where(F.col("parent").isNotNull() | F.col("conflict"))
             .select("p", F.col("parent").alias("a"), F.lit(1).alias("d"),
                     F.when(F.col("conflict"), "bad").otherwise("open").alias("st")))
    n_links = state.count()
    max_rounds = max(1, math.ceil(math.log2(n_links + 1)) + 2)
    for _ in range(max_rounds):
        nxt = state.alias("s").join(kinds.alias("k"), F.col("s.a") == F.col("k.a"), "left") \
            .join(state.select(F.col("p").alias("_a"), F.col("a").alias("_aa"), F.col("d").alias("_ad"),
                               F.col("st").alias("_ast")).alias("n"), F.col("s.a") == F.col("n._a"), "left")
        is_open = F.col("s.st") == "open"
        kind = F.col("k._kind")
        st = (F.when(~is_open, F.col("s.st"))
              .when(kind.isNull() | (kind == "root"), "done")
              .when(kind == "bad", "bad")
              .otherwise(F.col("n._ast")))
        a = F.when(is_open & (kind == "link"), F.col("n._aa")).otherwise(F.col("s.a"))
        d = F.when(is_open & (kind == "link"), F.col("s.d") + F.col("n._ad")).otherwise(F.col("s.d"))
        state = nxt.select(F.col("s.p").alias("p"), a.alias("a"), d.alias("d"), st.alias("st"))
        state = cut_lineage(state)  # the next round reads it twice
        if state.where(F.col("st") == "open").limit(1).count() == 0:
            break
    done = F.col("st") == "done"
    return state.select(F.col("p").alias("permission_id"), F.when(done, F.col("a")).alias("root_id"),
                        F.when(done, F.col("d")).cast("int").alias("depth"))


def grant_hierarchy_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return grant_hierarchy_roots_from(Tables(spark, base_dir).grants)


def group_grant_members_from(grants: DataFrame, recipients: DataFrame) -> DataFrame:
    """Per group, target and right: member rows, distinct members and whether
    the group is a known group recipient."""
    g = grants.where(F.col("TrusteeGroupObjectGUID").isNotNull())
    agg = (g.groupBy(fold_trim("TrusteeGroupObjectGUID").alias("group_guid"),
                     fold_trim("TargetObjectGUID").alias("target_guid"), "PermissionType")
           .agg(F.count(F.lit(1)).alias("member_rows"),
                F.count_distinct(F.lower("TrusteeObjectGUID")).alias("members"),
                F.count(F.when(F.col("TrusteeObjectGUID").isNull(), 1)).alias("unresolved_members")))
    groups = (recipients.where(F.lower("RecipientType").endswith("group"))
              .select(fold_trim("Guid").alias("group_guid")).distinct()
              .withColumn("group_known", F.lit(True)))
    return (agg.join(groups, "group_guid", "left")
            .select("group_guid", "target_guid", "PermissionType", "member_rows", "members",
                    "unresolved_members", F.coalesce("group_known", F.lit(False)).alias("group_known")))


def group_grant_members(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return group_grant_members_from(t.grants, t.recipients)


