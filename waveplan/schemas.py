"""Declared schemas of the landed exports, the staging tables and the user master.

Every table is read with a declared schema, never inferred. Column names keep
the source systems' spelling.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Landed exports, as written by the extract tools.
RAW_DDL = {
    "directory_users": (
        "ObjectGUID string, sAMAccountType bigint, sAMAccountName string, userPrincipalName string, "
        "cn string, displayName string, GivenName string, SurName string, DistinguishedName string, "
        "CanonicalName string, Mail string, mailNickname string, employeeID string, employeeNumber string, "
        "enabled boolean, department string, company string, city string, c string, co string, "
        "physicalDeliveryOfficeName string, targetAddress string, altRecipient string, "
        "forwardingAddress string, deliverandRedirect string, msExchRecipientTypeDetails string, "
        "msExchRemoteRecipientType string, msExchHideFromAddressLists string, homeMDB string, "
        "legacyExchangeDN string, notes string, extensionattribute1 string, extensionattribute5 string, "
        "whenCreated timestamp_ntz, whenChanged timestamp_ntz, LastLogonDate timestamp_ntz, "
        "AccountExpirationDate timestamp_ntz, msExchWhenMailboxCreated timestamp_ntz, "
        "mS_DS_ConsistencyGuid binary, msExchMailboxGUID binary, msExchArchiveGUID binary, "
        "proxyAddresses array<string>, memberof array<string>, msExchPoliciesExcluded array<string>, "
        "msexchextensioncustomattribute1 array<string>"),
    "user_master": (
        "ID bigint, ObjectGUID string, ExpectedAzureADImmutableID string, SourceOrganization string, "
        "enabled boolean, sAMAccountName string, userPrincipalName string, Mail string, displayName string, "
        "GivenName string, SurName string, DistinguishedName string, employeeNumber string, department string, "
        "company string, city string, msExchMailboxGUID string, msExchArchiveGUID string, "
        "msExchRecipientTypeDetails string, notes string, proxyAddresses string, LastLogonDate timestamp_ntz, "
        "whenCreated timestamp_ntz, whenChanged timestamp_ntz"),
    "cloud_users": (
        "ObjectId string, UserPrincipalName string, ImmutableId string, DisplayName string, FirstName string, "
        "LastName string, Department string, City string, UsageLocation string, UserType string, "
        "IsLicensed boolean, BlockCredential boolean, ValidationStatus string, WhenCreated timestamp_ntz, "
        "LastDirSyncTime timestamp_ntz, SoftDeletionTimestamp timestamp_ntz, ProxyAddresses array<string>, "
        "AlternateEmailAddresses array<string>, AlternateMobilePhones array<string>, "
        "Licenses array<struct<AccountSkuID:string,ServiceStatus:array<struct<"
        "ServicePlan:struct<ServiceName:string>,ProvisioningStatus:string>>>>"),
    "tenant_domains": (
        "Name string, IsInitial boolean, IsDefault boolean, Status string, Authentication string"),
    "recipients": (
        "Guid string, SourceOrganization string, ExchangeGuid string, Alias string, Name string, "
        "DisplayName string, DistinguishedName string, PrimarySmtpAddress string, RecipientType string, "
        "RecipientTypeDetails string, SamAccountName string, Department string, City string, Company string, "
        "Database string, MailboxMoveBatchName string, MailboxMoveStatus string, CustomAttribute1 string, "
        "HiddenFromAddressListsEnabled boolean, WhenCreated timestamp_ntz, EmailAddresses array<string>, "
        "ManagedBy array<string>, Capabilities array<string>"),
    "mailboxes": (
        "Guid string, SourceOrganization string, ExchangeGuid string, ArchiveGuid string, Alias string, "
        "DisplayName string, PrimarySmtpAddress string, UserPrincipalName string, RecipientTypeDetails string, "
        "Database string, ArchiveQuota string, MaxSendSize string, LitigationHoldEnabled boolean, "
        "IsShared boolean, ForwardingSmtpAddress string, WhenMailboxCreated timestamp_ntz, "
        "EmailAddresses array<string>, GrantSendOnBehalfTo array<string>, Languages array<string>"),
    "mailbox_stats": (
        "MailboxGuid string, DisplayName string, Database string, DatabaseName string, ServerName string, "
        "ItemCount bigint, DeletedItemCount bigint, AssociatedItemCount bigint, TotalItemSize string, "
        "TotalDeletedItemSize string, IsArchiveMailbox boolean, IsQuarantined boolean, IsValid boolean, "
        "DisconnectReason string, DisconnectDate timestamp_ntz, LastLogonTime timestamp_ntz, "
        "LastLoggedOnUserAccount string, StorageLimitStatus string"),
    "mail_databases": (
        "Name string, Mounted boolean, Server string, Recovery boolean, EdbFilePath string, DatabaseSize string"),
    "grants": (
        "PermissionIdentity bigint, ParentPermissionIdentity bigint, AssignmentType string, "
        "PermissionType string, SourceExchangeOrganization string, TargetDistinguishedName string, "
        "TargetObjectGUID string, TargetPrimarySMTPAddress string, TargetRecipientType string, "
        "TargetRecipientTypeDetails string, TrusteeDistinguishedName string, TrusteeGroupObjectGUID string, "
        "TrusteeIdentity string, TrusteeObjectGUID string, TrusteePrimarySMTPAddress string, "
        "TrusteeRecipientType string, TrusteeRecipientTypeDetails string"),
    "wave_members": "Wave decimal(3,2), ObjectGUID string",
    "wave_edits": (
        "edit_id bigint, requested_at timestamp_ntz, requested_by string, action string, "
        "wave_text string, ObjectGUID string"),
    "batch_feed": (
        "ObjectGUID string, BatchName string, MigrationEndpoint string, PrimarySMTPAddress string, "
        "RecipientTypeDetails string"),
    "copy_rates": "Server string, BytesPerHour bigint, ItemsPerHour bigint, MeasuredAt timestamp_ntz",
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


def columns_of(ddl: str) -> list[str]:
    """Top-level column names of a DDL string, without a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


# The user master, as stored between syncs.
MASTER_COLUMNS = columns_of(RAW_DDL["user_master"])

# Maximum widths of the user master's text columns, in UTF-16 code units.
# Columns not listed are unbounded.
MASTER_WIDTHS = {
    "ObjectGUID": 36, "ExpectedAzureADImmutableID": 24, "SourceOrganization": 10,
    "sAMAccountName": 256, "userPrincipalName": 1024, "Mail": 256, "displayName": 256,
    "GivenName": 64, "SurName": 64, "DistinguishedName": 256, "employeeNumber": 512,
    "department": 64, "company": 64, "city": 64, "msExchMailboxGUID": 36,
    "msExchArchiveGUID": 36, "msExchRecipientTypeDetails": 256,
}

# Widths of the full directory master schema, used to check staged directory
# rows before a merge. Text columns of the staging table not listed are 256;
# the unbounded ones are listed as None.
STAGED_USER_WIDTHS = {
    "c": 2, "deliverandRedirect": 5, "SourceOrganization": 10, "employeeID": 16,
    "ExpectedAzureADImmutableID": 24,
    "ObjectGUID": 36, "mS_DS_ConsistencyGuid": 36, "msExchMailboxGUID": 36, "msExchArchiveGUID": 36,
    "city": 64, "company": 64, "department": 64, "GivenName": 64, "SurName": 64, "mailNickname": 64,
    "employeeNumber": 512, "userPrincipalName": 1024, "extensionattribute1": 1024,
    "extensionattribute5": 1024, "targetAddress": 2048,
    "notes": None, "memberof": None, "proxyAddresses": None, "msexchextensioncustomattribute1": None,
}
STAGED_USER_DEFAULT_WIDTH = 256

# Permission staging: NOT NULL columns and widths in UTF-16 code units.
PERMISSION_NOT_NULL = [
    "PermissionIdentity", "AssignmentType", "PermissionType", "SourceExchangeOrganization",
    "TargetDistinguishedName", "TargetObjectGUID", "TargetRecipientType", "TargetRecipientTypeDetails",
    "TrusteeIdentity",
]
PERMISSION_WIDTHS = {
    "PermissionType": 20, "TargetObjectGUID": 36, "TrusteeObjectGUID": 36, "TrusteeGroupObjectGUID": 36,
    "AssignmentType": 50, "SourceExchangeOrganization": 50,
    "TargetRecipientType": 100, "TargetRecipientTypeDetails": 100,
    "TrusteeRecipientType": 100, "TrusteeRecipientTypeDetails": 100,
    "TargetDistinguishedName": 256, "TrusteeDistinguishedName": 256,
    "TargetPrimarySMTPAddress": 256, "TrusteePrimarySMTPAddress": 256, "TrusteeIdentity": 256,
}
PERMISSION_COLUMNS = columns_of(RAW_DDL["grants"])

# Column lists of the full staging tables, each in its table's column order.
# They are the names a landed feed is compared with before a load.
_ADUSERS_STAGING = """
AccountExpirationDate altRecipient c CanonicalName city cn co country company createTimeStamp
deliverandRedirect department displayName DistinguishedName employeeID employeeNumber enabled
extensionattribute1 extensionattribute10 extensionattribute11 extensionattribute12 extensionattribute13
extensionattribute14 extensionattribute15 extensionattribute2 extensionattribute3 extensionattribute4
extensionattribute5 extensionattribute6 extensionattribute7 extensionattribute8 extensionattribute9
forwardingAddress GivenName homeMDB homeMTA LastLogonDate legacyExchangeDN Mail mailNickname memberof
modifyTimeStamp mS-DS-ConsistencyGuid msExchArchiveGUID msExchArchiveName msexchextensioncustomattribute1
msexchextensioncustomattribute2 msexchextensioncustomattribute3 msexchextensioncustomattribute4
msexchextensioncustomattribute5 msExchGenericForwardingAddress msExchHideFromAddressLists
msExchHomeServerName msExchMailboxGUID msExchMasterAccountSID msExchPoliciesExcluded
msExchRecipientDisplayType msExchRecipientTypeDetails msExchRemoteRecipientType msExchUsageLocation
msExchUserCulture msExchVersion msExchWhenMailboxCreated notes physicalDeliveryOfficeName ObjectGUID
ExpectedAzureADImmutableID proxyAddresses SamAccountName SourceOrganization SurName targetAddress
userPrincipalName whenChanged whenCreated
"""
_AZUREUSERS_STAGING = """
SourceOrganization AlternateEmailAddresses AlternateMobilePhones BlockCredential City
CloudExchangeRecipientDisplayType Country Department DisplayName Fax FirstName ImmutableId
IsBlackberryUser IsLicensed LastDirSyncTime LastName LastPasswordChangeTimestamp
LicenseReconciliationNeeded Licenses ServiceStatus LiveId MobilePhone MSExchRecipientTypeDetails
MSRtcSipDeploymentLocator MSRtcSipPrimaryUserAddress ObjectId Office OverallProvisioningStatus
PasswordNeverExpires PasswordResetNotRequiredDuringActivate PhoneNumber PostalCode PreferredLanguage
ProxyAddresses ReleaseTrack SignInName SoftDeletionTimestamp State StreetAddress StrongPasswordRequired
StsRefreshTokensValidFrom Title UsageLocation UserLandingPageIdentifierForO365Shell UserPrincipalName
UserThemeIdentifierForO365Shell UserType ValidationStatus WhenCreated
"""
# ExchangeGuid is exported for every recipient, so the staging table keeps it too (the last column).
_RECIPIENTS_STAGING = """
SourceOrganization ActiveSyncMailboxPolicy ActiveSyncMailboxPolicyIsDefaulted AddressBookPolicy Alias
ArchiveDatabase ArchiveGuid ArchiveState AuthenticationType City Company CountryOrRegion CustomAttribute1
CustomAttribute10 CustomAttribute11 CustomAttribute12 CustomAttribute13 CustomAttribute14 CustomAttribute15
CustomAttribute2 CustomAttribute3 CustomAttribute4 CustomAttribute5 CustomAttribute6 CustomAttribute7
CustomAttribute8 CustomAttribute9 Database DatabaseName Department DisplayName DistinguishedName
EmailAddressPolicyEnabled ExchangeVersion ExpansionServer ExternalDirectoryObjectId ExternalEmailAddress
FirstName Guid HasActiveSyncDevicePartnership HiddenFromAddressListsEnabled Identity IsValid
IsValidSecurityPrincipal LastName LitigationHoldEnabled MailboxMoveBatchName MailboxMoveFlags
MailboxMoveRemoteHostName MailboxMoveSourceMDB MailboxMoveStatus MailboxMoveTargetMDB
ManagedFolderMailboxPolicy Manager Name Notes ObjectCategory Office OrganizationalUnit OrganizationId
OriginatingServer OwaMailboxPolicy Phone PostalCode PrimarySmtpAddress PSComputerName PSShowComputerName
RecipientType RecipientTypeDetails ResourceType RetentionPolicy SamAccountName ServerLegacyDN ServerName
SharingPolicy SKUAssigned StateOrProvince StorageGroupName Title UMEnabled UMMailboxPolicy
UMRecipientDialPlanId UsageLocation WhenChanged WhenChangedUTC WhenCreated WhenCreatedUTC
WhenMailboxCreated WindowsLiveID AddressListMembership Capabilities ExtensionCustomAttribute1
ExtensionCustomAttribute2 ExtensionCustomAttribute3 ExtensionCustomAttribute4 ExtensionCustomAttribute5
EmailAddresses ManagedBy ObjectClass PoliciesExcluded PoliciesIncluded ExchangeGuid
"""
_MAILBOXES_STAGING = """
SourceOrganization AcceptMessagesOnlyFrom AcceptMessagesOnlyFromDLMembers
AcceptMessagesOnlyFromSendersOrMembers AddressListMembership ArchiveName AuditAdmin AuditDelegate
AuditOwner BypassModerationFromSendersOrMembers EmailAddresses ExtensionCustomAttribute1
ExtensionCustomAttribute2 ExtensionCustomAttribute3 ExtensionCustomAttribute4 ExtensionCustomAttribute5
GrantSendOnBehalfTo Languages MailTipTranslations ModeratedBy ObjectClass PersistedCapabilities
PoliciesExcluded PoliciesIncluded ProtocolSettings RejectMessagesFrom RejectMessagesFromDLMembers
RejectMessagesFromSendersOrMembers ResourceCustom AddressBookPolicy ActiveSyncMailboxPolicy
ActiveSyncMailboxPolicyIsDefaulted Alias AntispamBypassEnabled ArchiveDatabase ArchiveDomain ArchiveGuid
ArchiveQuota ArchiveStatus ArchiveWarningQuota AuthenticationType AuditEnabled AuditLogAgeLimit
CalendarRepairDisabled CalendarVersionStoreDisabled CustomAttribute1 CustomAttribute10 CustomAttribute11
CustomAttribute12 CustomAttribute13 CustomAttribute14 CustomAttribute15 CustomAttribute2 CustomAttribute3
CustomAttribute4 CustomAttribute5 CustomAttribute6 CustomAttribute7 CustomAttribute8 CustomAttribute9
Database DeliverToMailboxAndForward DisabledArchiveDatabase Department DisabledArchiveGuid DisplayName
DistinguishedName DowngradeHighPriorityMessagesEnabled EmailAddressPolicyEnabled ExchangeGuid
ExchangeSecurityDescriptor ExchangeUserAccountControl ExchangeVersion ExternalDirectoryObjectId
ExternalOofOptions ForwardingAddress ForwardingSmtpAddress Guid HasPicture HasSpokenName
HiddenFromAddressListsEnabled Identity ImmutableId IsLinked IsMailboxEnabled IsResource IsShared IsValid
LastExchangeChangedTime LegacyExchangeDN LinkedMasterAccount LitigationHoldDate LitigationHoldEnabled
LitigationHoldOwner MailboxMoveBatchName MailboxMoveFlags MailboxMoveRemoteHostName MailboxMoveSourceMDB
MailboxMoveStatus MailboxMoveTargetMDB MailboxPlan MailTip ManagedFolderMailboxPolicy MaxBlockedSenders
MaxReceiveSize MaxSafeSenders MaxSendSize MessageTrackingReadStatusEnabled ModerationEnabled Name
ObjectCategory Office OfflineAddressBook OrganizationalUnit OrganizationId OriginatingServer
PrimarySmtpAddress PSComputerName PSShowComputerName RecipientLimits RecipientType RecipientTypeDetails
RecoverableItemsQuota RecoverableItemsWarningQuota RemoteAccountPolicy RemoteRecipientType
RequireSenderAuthenticationEnabled ResourceCapacity ResourceType RetainDeletedItemsFor
RetainDeletedItemsUntilBackup RetentionComment RetentionHoldEnabled RetentionPolicy RetentionUrl
RoleAssignmentPolicy RulesQuota SamAccountName SCLDeleteEnabled SCLDeleteThreshold SCLJunkEnabled
SCLJunkThreshold SCLQuarantineEnabled SCLQuarantineThreshold SCLRejectEnabled SCLRejectThreshold
SendModerationNotifications ServerLegacyDN ServerName SharingPolicy SimpleDisplayName
SingleItemRecoveryEnabled SKUAssigned StartDateForRetentionHold ThrottlingPolicy UMEnabled UsageLocation
UseDatabaseQuotaDefaults UseDatabaseRetentionDefaults UserPrincipalName WhenChanged WhenChangedUTC
WhenCreated WhenCreatedUTC WhenMailboxCreated WindowsEmailAddress WindowsLiveID
"""
_MAILBOX_STATS_STAGING = """
SourceOrganization AssociatedItemCount Database DatabaseName DeletedItemCount DisconnectDate
DisconnectReason DisplayName Identity IsArchiveMailbox IsQuarantined IsValid ItemCount
LastLoggedOnUserAccount LastLogoffTime LastLogonTime LegacyDN MailboxGuid MailboxTableIdentifier
MapiIdentity ObjectClass ServerName StorageLimitStatus TotalDeletedItemSize TotalItemSize
TotalItemSizeInBytes TotalDeletedItemSizeInBytes TotalItemSizeInGB TotalDeletedItemSizeInGB
"""

FULL_STAGING_COLUMNS = {
    "ADUsersStaging": _ADUSERS_STAGING.split(),
    "AzureUsersStaging": _AZUREUSERS_STAGING.split(),
    "ExchangeRecipientsStaging": _RECIPIENTS_STAGING.split(),
    "ExchangeMailboxesStaging": _MAILBOXES_STAGING.split(),
    "MailboxStatisticsStaging": _MAILBOX_STATS_STAGING.split(),
    "ExchangePermissionsStaging": PERMISSION_COLUMNS,
}

# Which full staging schema each landed feed is compared with.
FEED_STAGING_TABLE = {
    "directory_users": "ADUsersStaging",
    "cloud_users": "AzureUsersStaging",
    "recipients": "ExchangeRecipientsStaging",
    "mailboxes": "ExchangeMailboxesStaging",
    "mailbox_stats": "MailboxStatisticsStaging",
    "grants": "ExchangePermissionsStaging",
}

# Column lists of the staging tables this library writes, in table order.
STAGING_COLUMNS = {
    "directory_users_staging": (
        "ObjectGUID SamAccountName userPrincipalName cn displayName GivenName SurName DistinguishedName "
        "CanonicalName Mail mailNickname employeeID employeeNumber enabled department company city c co "
        "physicalDeliveryOfficeName targetAddress altRecipient forwardingAddress deliverandRedirect "
        "msExchRecipientTypeDetails msExchRemoteRecipientType msExchHideFromAddressLists homeMDB "
        "legacyExchangeDN notes extensionattribute1 extensionattribute5 whenCreated whenChanged "
        "LastLogonDate AccountExpirationDate msExchWhenMailboxCreated mS_DS_ConsistencyGuid "
        "msExchMailboxGUID msExchArchiveGUID proxyAddresses memberof msExchPoliciesExcluded "
        "msexchextensioncustomattribute1 ExpectedAzureADImmutableID SourceOrganization").split(),
    "cloud_users_staging": (
        "ObjectId UserPrincipalName ImmutableId DisplayName FirstName LastName Department City "
        "UsageLocation UserType IsLicensed BlockCredential ValidationStatus WhenCreated LastDirSyncTime "
        "SoftDeletionTimestamp ProxyAddresses AlternateEmailAddresses AlternateMobilePhones Licenses "
        "ServiceStatus SourceOrganization").split(),
    "recipients_staging": (
        "Guid SourceOrganization ExchangeGuid Alias Name DisplayName DistinguishedName PrimarySmtpAddress "
        "RecipientType RecipientTypeDetails SamAccountName Department City Company Database "
        "MailboxMoveBatchName MailboxMoveStatus CustomAttribute1 HiddenFromAddressListsEnabled WhenCreated "
        "EmailAddresses ManagedBy Capabilities").split(),
    "mailboxes_staging": (
        "Guid SourceOrganization ExchangeGuid ArchiveGuid Alias DisplayName PrimarySmtpAddress "
        "UserPrincipalName RecipientTypeDetails Database ArchiveQuota MaxSendSize LitigationHoldEnabled "
        "IsShared ForwardingSmtpAddress WhenMailboxCreated EmailAddresses GrantSendOnBehalfTo "
        "Languages").split(),
    "mailbox_stats_staging": (
        "MailboxGuid DisplayName Database DatabaseName ServerName ItemCount DeletedItemCount "
        "AssociatedItemCount TotalItemSize TotalDeletedItemSize IsArchiveMailbox IsQuarantined IsValid "
        "DisconnectReason DisconnectDate LastLogonTime LastLoggedOnUserAccount StorageLimitStatus "
        "TotalItemSizeInBytes TotalDeletedItemSizeInBytes TotalItemSizeInGB TotalDeletedItemSizeInGB "
        "SourceOrganization").split(),
    "permissions_staging": PERMISSION_COLUMNS,
}
