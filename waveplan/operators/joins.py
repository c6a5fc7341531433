"""Joins and unions that the planning reports are built from.

Keys are folded once (``fold``: case and trailing spaces ignored). NULL keys
never match. None of these joins forces a strategy: the optimiser and
adaptive execution pick broadcast or sort-merge from real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.text import fold
from waveplan.operators.filters import DELEGATE_RIGHTS, delegate_grants

ROLES = ("target", "trustee")


def stats_in_mounted_databases(stats: DataFrame, databases: DataFrame) -> DataFrame:
    """Statistics of mounted databases (a NULL flag is not mounted), as a semi
    join on the database name, so a database listed twice repeats nothing."""
    mounted = databases.where(F.col("Mounted")).select(F.col("Name").alias("_db"))
    return stats.join(mounted, stats["DatabaseName"] == mounted["_db"], "left_semi")


def keyed_users(users: DataFrame) -> DataFrame:
    """User master columns the reports show, with the folded GUID key ``_uk``."""
    return users.select(fold("ObjectGUID").alias("_uk"), "userPrincipalName", "ObjectGUID",
                        "employeeNumber", "enabled", "DistinguishedName", "department", "company",
                        "city", F.col("notes").alias("Notes"), "msExchMailboxGUID")


def keyed_waves(waves: DataFrame) -> DataFrame:
    """Wave rows with the folded GUID key ``_wk``; repeated rows are kept."""
    return waves.select(fold("ObjectGUID").alias("_wk"), "Wave")


def mailbox_owners(mailboxes: DataFrame, users: DataFrame) -> DataFrame:
    """Mailbox rows (key ``_ek``) with their owning user; mailboxes without a
    user drop out, repeated mailbox rows repeat."""
    u = keyed_users(users)
    return mailboxes.join(u, mailboxes["_ek"] == u["_uk"], "inner")


def with_cloud_counterpart(mailboxes: DataFrame, cloud: DataFrame) -> DataFrame:
    """Add the cloud twin's type details and address, matched on the folded
    primary address; every twin adds a row, no twin gives NULLs."""
    ol = cloud.select(fold("PrimarySmtpAddress").alias("_ak"),
                      F.col("RecipientTypeDetails").alias("EOLRecipientType"),
                      F.col("PrimarySmtpAddress").alias("EOLPrimarySMTP"))
    return mailboxes.join(ol, fold(mailboxes["PrimarySMTPAddress"]) == ol["_ak"], "left").drop("_ak")


def with_mailbox_stats(owners: DataFrame, stats: DataFrame) -> DataFrame:
    """Add item counts and sizes by the user's mailbox GUID (not the user GUID)."""
    st = stats.select(fold("MailboxGuid").alias("_mk"), "ItemCount", "TotalItemSizeInGB",
                      "DeletedItemCount", "TotalDeletedItemSizeInGB")
    return owners.join(st, fold(owners["msExchMailboxGUID"]) == st["_mk"], "left").drop("_mk")


def with_wave(users: DataFrame, waves: DataFrame, key: str = "_uk") -> DataFrame:
    """Add the user's wave from every wave row (NULL when unassigned)."""
    w = keyed_waves(waves)
    return users.join(w, users[key] == w["_wk"], "left").drop("_wk")


def delegate_pairs(grants: DataFrame, rights=DELEGATE_RIGHTS) -> DataFrame:
    """Folded (``_t`` target, ``_r`` trustee) of delegate grants with their number ``_n``; both ends are known."""
    return (delegate_grants(grants, rights)
            .select(fold("TargetObjectGUID").alias("_t"), fold("TrusteeObjectGUID").alias("_r"))
            .where(F.col("_t").isNotNull() & F.col("_r").isNotNull())
            .groupBy("_t", "_r").agg(F.count(F.lit(1)).alias("_n")))


def cross_wave_peers(pairs: DataFrame, users: DataFrame, waves: DataFrame, role: str) -> DataFrame:
    """Peers of each user that are unassigned or in another wave.

    ``role`` is the user's end of the grant: 'target' pairs it with its
    trustees, 'trustee' with its targets. Returns (``_u`` user, ``_w`` own
    wave, ``_name`` peer principal name, ``_pw`` peer wave). A peer counts when
    its wave is NULL or differs from the user's; for an unassigned user only
    unassigned peers count. ``pairs`` are the ``delegate_pairs`` of the grants,
    the same for both roles, so that a report of both scans and shuffles the grants once.
    """
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}")
    user_col, peer_col = ("_t", "_r") if role == "target" else ("_r", "_t")
    p = pairs.select(F.col(user_col).alias("_u"), F.col(peer_col).alias("_p"))
    u = keyed_users(users)
    w = keyed_waves(waves)
    names = u.select(F.col("_uk").alias("_p"), F.col("userPrincipalName").alias("_name"))
    peer_waves = w.select(F.col("_wk").alias("_p"), F.col("Wave").alias("_pw")).distinct()
    peers = p.join(names, "_p").join(peer_waves, "_p", "left")
    own = (u.select(F.col("_uk").alias("_u"))
           .join(w.select(F.col("_wk").alias("_u"), F.col("Wave").alias("_w")).distinct(), "_u", "left"))
    return (own.join(peers, "_u")
            .where(F.col("_pw").isNull() | (F.col("_pw") != F.col("_w")))
            .select("_u", "_w", "_name", "_pw"))


def wave_boundary_grants(grants: DataFrame, roster: DataFrame, outside: str,
                         rights=DELEGATE_RIGHTS) -> DataFrame:
    """Delegate grants with one end in the roster (column ``guid``) and the
    ``outside`` end ('target' or 'trustee') not in it: (``_o`` outsider, ``_n`` grants with one member)."""
    if outside not in ROLES:
        raise ValueError(f"outside must be one of {ROLES}")
    member_col, outsider_col = ("_r", "_t") if outside == "target" else ("_t", "_r")
    pairs = delegate_pairs(grants, rights)
    members = roster.select(F.col("guid").alias("_m")).distinct()
    inside = pairs.join(members, pairs[member_col] == members["_m"], "left_semi")
    out = inside.join(members, inside[outsider_col] == members["_m"], "left_anti")
    return out.select(F.col(outsider_col).alias("_o"), "_n")


def grants_with_known_status(grants: DataFrame, users: DataFrame, role: str, enabled_name: str) -> DataFrame:
    """Join grants (folded key column ``_key`` of the ``role`` end) to users
    whose ``enabled`` is known; grants of unknown users or a NULL flag drop
    out, while a false flag stays."""
    known = (users.where(F.col("enabled").isNotNull())
             .select(fold("ObjectGUID").alias("_uk"), F.col("enabled").alias(enabled_name)))
    return grants.join(known, grants["_key"] == known["_uk"], "inner").drop("_uk")


def both_directions(targets: DataFrame, trustees: DataFrame) -> DataFrame:
    """Label the two boundary results 'Target' and 'Trustee' and union them.
    The labels differ, so the union removes nothing."""
    return (targets.withColumn("ConnectionType", F.lit("Target"))
            .unionByName(trustees.withColumn("ConnectionType", F.lit("Trustee"))))


def all_cloud_users(active: DataFrame, deleted: DataFrame) -> DataFrame:
    """Active and soft-deleted cloud users together, duplicates kept."""
    return active.unionByName(deleted, allowMissingColumns=True)
