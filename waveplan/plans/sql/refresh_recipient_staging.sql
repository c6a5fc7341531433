-- Staging rows of the on-premises organisation's recipients.
SELECT nullif(Guid, '') AS Guid, nullif(SourceOrganization, '') AS SourceOrganization,
       nullif(ExchangeGuid, '') AS ExchangeGuid, nullif(Alias, '') AS Alias, nullif(Name, '') AS Name,
       nullif(DisplayName, '') AS DisplayName, nullif(DistinguishedName, '') AS DistinguishedName,
       nullif(PrimarySmtpAddress, '') AS PrimarySmtpAddress, nullif(RecipientType, '') AS RecipientType,
       nullif(RecipientTypeDetails, '') AS RecipientTypeDetails, nullif(SamAccountName, '') AS SamAccountName,
       nullif(Department, '') AS Department, nullif(City, '') AS City, nullif(Company, '') AS Company,
       nullif(Database, '') AS Database, nullif(MailboxMoveBatchName, '') AS MailboxMoveBatchName,
       nullif(MailboxMoveStatus, '') AS MailboxMoveStatus, nullif(CustomAttribute1, '') AS CustomAttribute1,
       CASE WHEN HiddenFromAddressListsEnabled THEN 'True' END AS HiddenFromAddressListsEnabled, WhenCreated,
       CASE WHEN len(EmailAddresses) > 0 THEN array_to_string(EmailAddresses, '|') END AS EmailAddresses,
       CASE WHEN len(ManagedBy) > 0 THEN array_to_string(ManagedBy, '|') END AS ManagedBy,
       CASE WHEN len(Capabilities) > 0 THEN array_to_string(Capabilities, '|') END AS Capabilities
FROM recipients WHERE lower(rtrim(SourceOrganization)) = 'emd'
