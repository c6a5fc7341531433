"""Directory and cloud identity reports: anchors, licences, addresses and OUs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.guids import immutable_id
from waveplan.functions.text import blank_to_null, fold_trim
from waveplan.operators.filters import user_accounts
from waveplan.operators.matching import comparable_name, similar_names
from waveplan.operators.ranking import flag_newest
from waveplan.sources.tables import Tables

SMTP_PREFIX = "smtp"
PRIMARY_SMTP_PREFIX = "SMTP"  # the primary address is written with an upper-case prefix


def account_anchors(directory_users: DataFrame) -> DataFrame:
    """User accounts with their expected cloud anchor."""
    return user_accounts(directory_users).select(
        "ObjectGUID", "userPrincipalName", immutable_id(F.col("ObjectGUID")).alias("anchor"))


def _is_active(cloud: DataFrame):
    return cloud["SoftDeletionTimestamp"].isNull()


def active_cloud_users(cloud_users: DataFrame) -> DataFrame:
    """Cloud users that are not soft-deleted."""
    return cloud_users.where(_is_active(cloud_users))


def cloud_match_report_from(directory_users: DataFrame, cloud_users: DataFrame) -> DataFrame:
    """Each user account's match to cloud users through the expected anchor."""
    acc = account_anchors(directory_users)
    by_anchor = (cloud_users.where(F.col("ImmutableId").isNotNull())
                 .groupBy(F.col("ImmutableId").alias("anchor"))
                 .agg(F.count(F.when(_is_active(cloud_users), 1)).alias("cloud_active"),
                      F.count(F.when(~_is_active(cloud_users), 1)).alias("cloud_deleted"),
                      F.max(F.when(_is_active(cloud_users), F.col("UserPrincipalName"))).alias("_cloud_upn")))
    j = acc.join(by_anchor, "anchor", "left")
    active = F.coalesce("cloud_active", F.lit(0))
    deleted = F.coalesce("cloud_deleted", F.lit(0))
    status = (F.when(active == 1, "matched").when(active > 1, "duplicate")
              .when(deleted > 0, "deleted_only").otherwise("missing"))
    upn_match = F.when(active == 1, F.coalesce(fold_trim("userPrincipalName") == fold_trim("_cloud_upn"),
                                               F.lit(False)))
    return j.select("ObjectGUID", "anchor", active.cast("bigint").alias("cloud_active"),
                    deleted.cast("bigint").alias("cloud_deleted"), status.alias("status"),
                    upn_match.alias("upn_match"))


def cloud_match_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cloud_match_report_from(t.directory_users, t.cloud_users)


def cloud_only_users_from(cloud_users: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Active cloud users with no anchor, or an anchor no user account has."""
    active = cloud_users.where(_is_active(cloud_users))
    cols = ["ObjectId", "UserPrincipalName", "ImmutableId", "IsLicensed", "UserType"]
    no_anchor = (active.where(F.col("ImmutableId").isNull() | (F.col("ImmutableId") == ""))
                 .select(*cols, F.lit("no_anchor").alias("reason")))
    anchors = account_anchors(directory_users).select("anchor")
    unknown = (active.where(F.col("ImmutableId") != "")
               .join(anchors, F.col("ImmutableId") == anchors["anchor"], "left_anti")
               .select(*cols, F.lit("unknown_anchor").alias("reason")))
    return no_anchor.unionByName(unknown)


def cloud_only_users(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cloud_only_users_from(t.cloud_users, t.directory_users)


def cloud_match_candidates_from(directory_users: DataFrame, cloud_users: DataFrame) -> DataFrame:
    """Cloud users that may belong to accounts without an active one: by equal sign-in name or similar display name.

    Names are compared as distinct pairs, then matched back to everyone who bears them.
    """
    unmatched = (cloud_match_report_from(directory_users, cloud_users).where(F.col("status").isin("missing", "deleted_only"))
                 .select("ObjectGUID"))
    accounts = user_accounts(directory_users).join(unmatched, "ObjectGUID", "left_semi").select(
        "ObjectGUID", blank_to_null(fold_trim("userPrincipalName")).alias("upn"), comparable_name("displayName").alias("name"))
    cloud = cloud_users.join(cloud_only_users_from(cloud_users, directory_users), "ObjectId", "left_semi").select(
        "ObjectId", blank_to_null(fold_trim("UserPrincipalName")).alias("cloud_upn"), comparable_name("DisplayName").alias("cloud_name"))
    alike = similar_names(accounts, cloud.select(F.col("cloud_name").alias("name")))
    by_name = (alike.select(F.col("left").alias("name"), F.col("right").alias("cloud_name"))
               .join(accounts, "name").join(cloud, "cloud_name").select("ObjectGUID", "ObjectId"))
    by_upn = accounts.join(cloud, accounts["upn"] == cloud["cloud_upn"]).select("ObjectGUID", "ObjectId")
    return (by_name.unionByName(by_upn).distinct().join(accounts, "ObjectGUID").join(cloud, "ObjectId")
            .select("ObjectGUID", "ObjectId", F.coalesce(F.col("upn") == F.col("cloud_upn"), F.lit(False)).alias("upn_match"),
                    F.levenshtein("name", "cloud_name").alias("name_distance")))


def cloud_match_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cloud_match_candidates_from(t.directory_users, t.cloud_users)


def restore_candidates_from(cloud_users: DataFrame, directory_users: DataFrame) -> DataFrame:
    """Soft-deleted cloud users whose account has no active cloud user."""
    acc = account_anchors(directory_users).select("anchor", "ObjectGUID")
    active = cloud_users.where(_is_active(cloud_users)).select(F.col("ImmutableId").alias("anchor"))
    orphaned = acc.join(active, "anchor", "left_anti")
    deleted = (cloud_users.where(~_is_active(cloud_users))
               .select("ObjectId", "UserPrincipalName", "ImmutableId", "SoftDeletionTimestamp"))
    cand = deleted.join(orphaned, deleted["ImmutableId"] == orphaned["anchor"]).drop("anchor")
    return (flag_newest(cand, "ImmutableId", "SoftDeletionTimestamp", "ObjectId")
            .select("ObjectId", "UserPrincipalName", "ImmutableId", "SoftDeletionTimestamp", "ObjectGUID",
                    "newest"))


def restore_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return restore_candidates_from(t.cloud_users, t.directory_users)


def duplicate_immutable_ids_from(cloud_users: DataFrame) -> DataFrame:
    """Anchors held by two or more cloud users, active or deleted."""
    c = cloud_users.where(F.col("ImmutableId").isNotNull() & (F.col("ImmutableId") != ""))
    return (c.groupBy("ImmutableId")
            .agg(F.count(F.when(_is_active(c), 1)).alias("active_count"),
                 F.count(F.when(~_is_active(c), 1)).alias("deleted_count"),
                 F.sort_array(F.collect_list("ObjectId")).alias("object_ids"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
            .select("ImmutableId", "active_count", "deleted_count", "object_ids"))


def duplicate_immutable_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_immutable_ids_from(Tables(spark, base_dir).cloud_users)


def license_usage_from(cloud_users: DataFrame) -> DataFrame:
    """Licence assignments and holders per product, by user state."""
    lic = (cloud_users.select("ObjectId", _is_active(cloud_users).alias("_active"),
                              F.explode("Licenses").alias("_l"))
           .select("ObjectId", "_active", F.col("_l.AccountSkuID").alias("AccountSkuID"))
           .where(F.col("AccountSkuID").isNotNull()))
    return (lic.groupBy("AccountSkuID")
            .agg(F.count(F.lit(1)).alias("assignments"),
                 F.count_distinct(F.when(F.col("_active"), F.col("ObjectId"))).alias("active_users"),
                 F.count_distinct(F.when(~F.col("_active"), F.col("ObjectId"))).alias("deleted_users")))


def license_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return license_usage_from(Tables(spark, base_dir).cloud_users)


def service_plan_status_from(cloud_users: DataFrame) -> DataFrame:
    """Provisioning states of every service plan of every licence of active users."""
    active = cloud_users.where(_is_active(cloud_users))
    plans = (active.select("ObjectId", F.explode("Licenses").alias("_l"))
             .select("ObjectId", F.col("_l.AccountSkuID").alias("AccountSkuID"),
                     F.explode("_l.ServiceStatus").alias("_s"))
             .select("ObjectId", "AccountSkuID", F.col("_s.ServicePlan.ServiceName").alias("ServiceName"),
                     F.col("_s.ProvisioningStatus").alias("ProvisioningStatus")))
    return (plans.groupBy("AccountSkuID", "ServiceName", "ProvisioningStatus")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("ObjectId").alias("users")))


def service_plan_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_plan_status_from(Tables(spark, base_dir).cloud_users)


def proxy_address_conflicts_from(directory_users: DataFrame) -> DataFrame:
    """SMTP addresses claimed by two or more directory objects."""
    e = directory_users.select("ObjectGUID", F.explode("proxyAddresses").alias("_p"))
    prefix = F.substring_index("_p", ":", 1)
    addr = F.lower(F.trim(F.expr("substring(_p, instr(_p, ':') + 1)")))
    smtp = (e.where(F.col("_p").contains(":") & (F.lower(prefix) == SMTP_PREFIX))
            .select(addr.alias("address"), "ObjectGUID", (prefix == PRIMARY_SMTP_PREFIX).alias("_primary"))
            .groupBy("address", "ObjectGUID").agg(F.max("_primary").alias("_primary")))
    return (smtp.groupBy("address")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("ObjectGUID")).alias("object_guids"),
                 F.count(F.when(F.col("_primary"), 1)).alias("primary_holders"))
            .where(F.col("accounts") >= 2))


def proxy_address_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return proxy_address_conflicts_from(Tables(spark, base_dir).directory_users)


def upn_mail_mismatch_from(directory_users: DataFrame) -> DataFrame:
    """User accounts whose sign-in name and mail address disagree."""
    acc = user_accounts(directory_users)
    u = F.lower(blank_to_null(F.trim("userPrincipalName")))
    m = F.lower(blank_to_null(F.trim("Mail")))
    kind = (F.when(u.isNull() & m.isNotNull(), "no_upn").when(m.isNull() & u.isNotNull(), "no_mail")
            .when(u != m, "differs"))
    return (acc.select("ObjectGUID", "userPrincipalName", "Mail", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def upn_mail_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return upn_mail_mismatch_from(Tables(spark, base_dir).directory_users)


DEFAULT_AS_OF = datetime(2026, 11, 30)


def stale_enabled_accounts_from(directory_users: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                                days: int = 90) -> DataFrame:
    """Enabled accounts with no logon within ``days`` days before ``as_of``."""
    acc = user_accounts(directory_users).where(F.col("enabled"))
    # Wall-clock arithmetic on timestamp_ntz values: no session time zone is involved.
    as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = as_of_col - F.make_dt_interval(F.lit(days))
    micros = F.timestamp_diff("MICROSECOND", F.col("LastLogonDate"), as_of_col)
    days_since = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (acc.where(F.col("LastLogonDate").isNull() | (F.col("LastLogonDate") < cutoff))
            .select("ObjectGUID", "sAMAccountName", "LastLogonDate", days_since.alias("days_since")))


def stale_enabled_accounts(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           days: int = 90) -> DataFrame:
    return stale_enabled_accounts_from(Tables(spark, base_dir).directory_users, as_of, days)


def forwarding_accounts_from(directory_users: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """User accounts that forward mail, through the directory or their mailbox."""
    acc = user_accounts(directory_users)
    fwd = (mailboxes.select(fold_trim("Guid").alias("_k"), blank_to_null("ForwardingSmtpAddress").alias("_f"))
           .where(F.col("_f").isNotNull())
           .groupBy("_k").agg(F.min("_f").alias("forwarding_smtp")))
    j = acc.join(fwd, fold_trim(acc["ObjectGUID"]) == fwd["_k"], "left")
    keep = (blank_to_null("altRecipient").isNotNull() | blank_to_null("forwardingAddress").isNotNull()
            | F.col("forwarding_smtp").isNotNull())
    dr = F.coalesce(F.lower(F.trim("deliverandRedirect")) == "true", F.lit(False))
    return j.where(keep).select("ObjectGUID", "altRecipient", "forwardingAddress", "forwarding_smtp",
                                dr.alias("deliver_and_redirect"))


def forwarding_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forwarding_accounts_from(t.directory_users, t.mailboxes)


def ou_path(dn) -> F.Column:
    """Lower-cased OU path of a distinguished name: its 'OU=' parts in order.

    The name is split at commas not escaped with a backslash.
    """
    parts = F.split(dn, r"(?<!\\),")
    ous = F.filter(parts, lambda p: F.lower(p).startswith("ou="))
    return F.coalesce(F.lower(F.array_join(ous, ",")), F.lit(""))


def ou_rollup_from(directory_users: DataFrame) -> DataFrame:
    acc = user_accounts(directory_users)
    return (acc.groupBy(ou_path(F.col("DistinguishedName")).alias("ou_path"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count(F.when(F.col("enabled"), 1)).alias("enabled_users"),
                 F.count("msExchMailboxGUID").alias("mailbox_users")))


def ou_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ou_rollup_from(Tables(spark, base_dir).directory_users)


def group_membership_sizes_from(directory_users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Members of every group named in user accounts' memberships."""
    acc = user_accounts(directory_users)
    m = (acc.select("ObjectGUID", "enabled", F.explode("memberof").alias("_g"))
         .where(F.col("_g").isNotNull())
         .select(F.lower(F.trim("_g")).alias("group_dn"), "ObjectGUID", "enabled").distinct())
    sizes = (m.groupBy("group_dn")
             .agg(F.count_distinct("ObjectGUID").alias("members"),
                  F.count_distinct(F.when(F.col("enabled"), F.col("ObjectGUID"))).alias("enabled_members")))
    known = recipients.select(F.lower(F.trim("DistinguishedName")).alias("group_dn")).distinct()
    known = known.withColumn("mail_enabled", F.lit(True))
    return (sizes.join(known, "group_dn", "left")
            .select("group_dn", "members", "enabled_members",
                    F.coalesce("mail_enabled", F.lit(False)).alias("mail_enabled")))


def group_membership_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return group_membership_sizes_from(t.directory_users, t.recipients)
