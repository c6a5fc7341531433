-- Recipients exported more than once per organisation, and whether the repeats are identical.
SELECT SourceOrganization, lower(trim(Guid)) AS Guid, count(*) AS row_count,
       count(DISTINCT (Guid, SourceOrganization, ExchangeGuid, Alias, Name, DisplayName, DistinguishedName,
                       PrimarySmtpAddress, RecipientType, RecipientTypeDetails, SamAccountName, Department, City,
                       Company, Database, MailboxMoveBatchName, MailboxMoveStatus, CustomAttribute1,
                       HiddenFromAddressListsEnabled, WhenCreated, EmailAddresses, ManagedBy, Capabilities)) = 1
         AS identical
FROM recipients GROUP BY 1, 2 HAVING count(*) >= 2
