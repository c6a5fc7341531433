"""Row filters over the landed tables.

NULL fails every test: a row whose tested column is NULL is dropped, except
where a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.text import contains_ci, ends_with_ci, eq_ci, fold

USER_ACCOUNT_TYPE = 805306368  # sAMAccountType of a normal user account
ONPREM_ORG = "EMD"
CLOUD_ORG = "OL"
DELEGATE_RIGHTS = ("FullAccess", "SendOnBehalf")


def user_accounts(raw_users: DataFrame) -> DataFrame:
    """Directory rows of user accounts; disabled accounts stay."""
    return raw_users.where(F.col("sAMAccountType") == USER_ACCOUNT_TYPE)


def live_statistics(stats: DataFrame) -> DataFrame:
    """Drop soft-deleted statistics (any case); a NULL reason is kept."""
    return stats.where(~F.lower(F.col("DisconnectReason")).eqNullSafe("softdeleted"))


def onprem_mailbox_rows(recipients: DataFrame, org: str = ONPREM_ORG) -> DataFrame:
    """Recipients of the on-premises organisation that are real mailboxes there.

    The type must contain 'mailbox' and the type details must not start with
    'Remote' (a mailbox already moved leaves a remote mail user behind).
    """
    return recipients.where(
        eq_ci("SourceOrganization", org)
        & F.col("RecipientType").ilike("%mailbox%")
        & ~F.col("RecipientTypeDetails").ilike("remote%"))


def onprem_mailboxes(recipients: DataFrame, org: str = ONPREM_ORG) -> DataFrame:
    """On-premises mailboxes projected to their folded GUID ``_ek``, address and type details."""
    return (onprem_mailbox_rows(recipients, org)
            .select(fold("Guid").alias("_ek"), F.col("PrimarySmtpAddress").alias("PrimarySMTPAddress"),
                    F.col("RecipientTypeDetails").alias("OPRecipientType")))


def cloud_recipients(recipients: DataFrame, org: str = CLOUD_ORG) -> DataFrame:
    return recipients.where(eq_ci("SourceOrganization", org))


def delegate_grants(grants: DataFrame, rights=DELEGATE_RIGHTS) -> DataFrame:
    """Grants that make a delegate: FullAccess or SendOnBehalf, direct or through a group."""
    return grants.where(fold("PermissionType").isin([r.lower() for r in rights]))


def reportable_grants(grants: DataFrame, exclude: str = "quest") -> DataFrame:
    """Grants counted by the top-targets and top-trustees reports.

    Neither distinguished name contains ``exclude`` (tool accounts); the right
    is SendOnBehalf, FullAccess or None; the assignment is Direct or None; the
    trustee is not a group; neither end is already a remote (moved) mailbox.
    Tests ignore case and a NULL in any tested column drops the row.
    """
    return grants.where(
        ~contains_ci("TargetDistinguishedName", exclude)
        & ~contains_ci("TrusteeDistinguishedName", exclude)
        & fold("PermissionType").isin("sendonbehalf", "fullaccess", "none")
        & fold("AssignmentType").isin("direct", "none")
        & ~ends_with_ci("TrusteeRecipientType", "group")
        & (fold("TrusteeRecipientTypeDetails") != "remoteusermailbox")
        & (fold("TargetRecipientTypeDetails") != "remoteusermailbox"))


def wave_roster(waves: DataFrame, wave) -> DataFrame:
    """Folded GUIDs of the users planned into ``wave``."""
    return (waves.where(F.col("Wave") == F.lit(wave).cast("decimal(3,2)"))
            .select(fold("ObjectGUID").alias("guid")).distinct())

