"""The four planning reports: candidate list, wave outsiders, top targets and
top trustees.

Text equality ignores case and trailing spaces; keys are folded once with
``fold`` and the smallest original spelling is shown. The permission feed is
the largest input and is heavily skewed (one shared mailbox can be the target
of a tenth of all grants), so every report reduces grants by a partial
aggregation or a distinct on the join key before joining them to users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.text import fold
from waveplan.functions.waves import check_wave
from waveplan.operators.filters import (
    CLOUD_ORG, DELEGATE_RIGHTS, ONPREM_ORG, cloud_recipients, onprem_mailboxes, reportable_grants, wave_roster,
)
from waveplan.operators.joins import (
    both_directions, cross_wave_peers, delegate_pairs, grants_with_known_status, keyed_waves, mailbox_owners,
    wave_boundary_grants, with_cloud_counterpart, with_mailbox_stats, with_wave,
)
from waveplan.operators.normalize import normalize_mailbox_stats
from waveplan.operators.peers import PREFIX_COLUMNS, boundary_counts, peer_lists
from waveplan.sources.tables import Tables

# ----------------------------------------------------------------- top targets / trustees

TARGET_KEYS = ["TargetDistinguishedName", "TargetObjectGUID", "TargetPrimarySMTPAddress",
               "TargetRecipientType", "TargetRecipientTypeDetails"]
TRUSTEE_KEYS = ["TrusteeDistinguishedName", "TrusteeObjectGUID", "TrusteePrimarySMTPAddress",
                "TrusteeRecipientType", "TrusteeRecipientTypeDetails"]


def _grant_ranking(grants: DataFrame, users: DataFrame, keys: list[str], role: str, counted,
                   count_name: str, enabled_name: str, min_count: int, exclude: str) -> DataFrame:
    g = reportable_grants(grants, exclude)
    kcols = [f"_k_{c}" for c in keys]
    guid_key = f"_k_{keys[1]}"
    # Partial aggregation of the feed per folded description, before any join:
    # map-side combine collapses hot targets or trustees in every task.
    pre = (g.select(*[fold(c).alias(k) for c, k in zip(keys, kcols)], *keys, counted.alias("_counted"))
           .groupBy(*kcols)
           .agg(*[F.min(c).alias(c) for c in keys], F.count("_counted").alias("_n"))
           .withColumn("_key", F.col(guid_key)))
    joined = grants_with_known_status(pre, users, role, enabled_name)
    return (joined.groupBy(*kcols, enabled_name)
            .agg(F.sum("_n").cast("bigint").alias(count_name), *[F.min(c).alias(c) for c in keys])
            .where(F.col(count_name) >= min_count))


def top_targets_from(grants: DataFrame, users: DataFrame, min_count: int = 10,
                     exclude: str = "quest") -> DataFrame:
    """Targets with at least ``min_count`` reportable grants.

    Each grant joins the user master on the target GUID; grants whose target
    is unknown or whose ``enabled`` is NULL drop out (a false flag stays).
    TrusteeCount counts non-NULL trustee GUIDs, repeats included.
    """
    r = _grant_ranking(grants, users, TARGET_KEYS, "target", F.col("TrusteeObjectGUID"),
                       "TrusteeCount", "TargetEnabled", min_count, exclude)
    return (r.select("TrusteeCount", *TARGET_KEYS, "TargetEnabled")
            .orderBy(F.col("TrusteeCount").desc()))


def top_trustees_from(grants: DataFrame, users: DataFrame, min_count: int = 10,
                      exclude: str = "quest") -> DataFrame:
    """Trustees holding at least ``min_count`` reportable grants.

    Each grant joins the user master on the trustee GUID. TargetCount counts
    the grant rows, repeats included.
    """
    r = _grant_ranking(grants, users, TRUSTEE_KEYS, "trustee", F.lit(1),
                       "TargetCount", "TrusteeEnabled", min_count, exclude)
    return (r.select("TargetCount", "TrusteeDistinguishedName", "TrusteeObjectGUID",
                     "TrusteePrimarySMTPAddress", "TrusteeEnabled", "TrusteeRecipientType",
                     "TrusteeRecipientTypeDetails")
            .orderBy(F.col("TargetCount").desc()))


def top_targets(spark: SparkSession, base_dir: str, min_count: int = 10, exclude: str = "quest") -> DataFrame:
    t = Tables(spark, base_dir)
    return top_targets_from(t.grants, t.user_master, min_count, exclude)


def top_trustees(spark: SparkSession, base_dir: str, min_count: int = 10, exclude: str = "quest") -> DataFrame:
    t = Tables(spark, base_dir)
    return top_trustees_from(t.grants, t.user_master, min_count, exclude)


# ----------------------------------------------------------------- candidate list

def candidate_rows(recipients: DataFrame, users: DataFrame, stats_staging: DataFrame, waves: DataFrame, pairs: DataFrame,
                   onprem_org: str = ONPREM_ORG, cloud_org: str = CLOUD_ORG, only: DataFrame | None = None) -> DataFrame:
    """The candidate list's rows in no order, from the ``delegate_pairs`` of the grants.

    ``only`` limits them to the users with these folded GUIDs (``_k``).
    """
    mailboxes = onprem_mailboxes(recipients, onprem_org)
    of_targets = of_trustees = pairs
    if only is not None:
        mailboxes, of_targets, of_trustees = [
            rows.join(only.withColumnRenamed("_k", key), key, "left_semi") for rows, key in ((mailboxes, "_ek"), (pairs, "_t"), (pairs, "_r"))]
    owners = mailbox_owners(mailboxes, users)
    twins = with_cloud_counterpart(owners, cloud_recipients(recipients, cloud_org))
    base = with_wave(with_mailbox_stats(twins, stats_staging), waves)
    trustees = peer_lists(cross_wave_peers(of_targets, users, waves, "target"), "TrusteeAndWave", "TrusteeCount")
    targets = peer_lists(cross_wave_peers(of_trustees, users, waves, "trustee"), "TargetAndWave", "TargetCount")

    def of_row(lists: DataFrame) -> Column:
        # Not a null-safe equality: as a join key, the wave would have rows and lists, both dealt out by user, shuffled again.
        same_wave = F.coalesce(base["Wave"] == lists["_w"], base["Wave"].isNull() & lists["_w"].isNull())
        return (base["_uk"] == lists["_u"]) & same_wave

    out = base.join(trustees, of_row(trustees), "left").drop("_u", "_w").join(targets, of_row(targets), "left")
    return out.select(*PREFIX_COLUMNS, "EOLRecipientType", "EOLPrimarySMTP", "ItemCount", "TotalItemSizeInGB",
                      "DeletedItemCount", "TotalDeletedItemSizeInGB", "TrusteeAndWave",
                      F.coalesce("TrusteeCount", F.lit(0)).alias("TrusteeCount"), "TargetAndWave",
                      F.coalesce("TargetCount", F.lit(0)).alias("TargetCount"), "Wave")


def candidate_list_from(recipients: DataFrame, users: DataFrame, stats_staging: DataFrame,
                        waves: DataFrame, grants: DataFrame, onprem_org: str = ONPREM_ORG,
                        cloud_org: str = CLOUD_ORG, rights=DELEGATE_RIGHTS) -> DataFrame:
    """Every on-premises mailbox with its owner, cloud twin, size, wave and
    cross-wave delegates (TrusteeAndWave) and delegators (TargetAndWave).

    Rows multiply with repeated recipients, statistics and wave rows, as the
    joins dictate; nothing is deduplicated silently.
    """
    rows = candidate_rows(recipients, users, stats_staging, waves, delegate_pairs(grants, rights), onprem_org, cloud_org)
    return rows.orderBy(F.col("Wave").asc_nulls_first())


def candidate_list(spark: SparkSession, base_dir: str, onprem_org: str = ONPREM_ORG,
                   cloud_org: str = CLOUD_ORG, rights=DELEGATE_RIGHTS) -> DataFrame:
    t = Tables(spark, base_dir)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, onprem_org)
    return candidate_list_from(t.recipients, t.user_master, stats, t.wave_members, t.grants,
                               onprem_org, cloud_org, rights)


def publish_candidate_list(spark: SparkSession, base_dir: str, name: str = "MigrationCandidateList",
                           warehouse: str | None = None) -> DataFrame:
    """Write the candidate list as a new version of table ``name`` and register
    it as a view of that name for SQL; later jobs read it with ``read_candidate_list``."""
    from waveplan.sources.staging import VersionedTable
    table = VersionedTable(spark, name, warehouse)
    version = table.write(candidate_list(spark, base_dir))
    df = table.read(version=version)
    df.createOrReplaceTempView(name)
    return df


def read_candidate_list(spark: SparkSession, name: str = "MigrationCandidateList",
                        warehouse: str | None = None) -> DataFrame:
    """The candidate list last published in ``warehouse``."""
    from waveplan.sources.staging import VersionedTable
    df = VersionedTable(spark, name, warehouse).read()
    if df is None:
        raise LookupError(f"candidate list {name!r} has not been published")
    return df.orderBy(F.col("Wave").asc_nulls_first())


# ----------------------------------------------------------------- wave outsiders

def wave_outsiders_from(recipients: DataFrame, users: DataFrame, waves: DataFrame, grants: DataFrame,
                        wave="4.00", onprem_org: str = ONPREM_ORG, rights=DELEGATE_RIGHTS) -> DataFrame:
    """On-premises mailboxes outside ``wave`` that share delegate grants with
    its members, one row per direction.

    ConnectionType is the outsider's role: 'Target' when a member is its
    trustee, 'Trustee' when it is trustee of a member's mailbox.
    ConnectionCount counts grant rows times the outsider's matching user,
    recipient and wave rows, so every repeat adds.
    """
    roster = wave_roster(waves, check_wave(wave))
    boundary = both_directions(wave_boundary_grants(grants, roster, "target", rights),
                               wave_boundary_grants(grants, roster, "trustee", rights))
    owners = mailbox_owners(onprem_mailboxes(recipients, onprem_org), users)
    return boundary_counts(boundary, owners, keyed_waves(waves)).orderBy(F.col("ConnectionCount").desc())


def wave_outsiders(spark: SparkSession, base_dir: str, wave="4.00", onprem_org: str = ONPREM_ORG) -> DataFrame:
    t = Tables(spark, base_dir)
    return wave_outsiders_from(t.recipients, t.user_master, t.wave_members, t.grants, wave, onprem_org)


