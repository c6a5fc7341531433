-- Mailbox staging rows: falsy values cleared, flags as 'True', lists pipe-joined.
SELECT nullif(Guid, '') AS Guid, nullif(SourceOrganization, '') AS SourceOrganization,
       nullif(ExchangeGuid, '') AS ExchangeGuid, nullif(ArchiveGuid, '') AS ArchiveGuid, nullif(Alias, '') AS Alias,
       nullif(DisplayName, '') AS DisplayName, nullif(PrimarySmtpAddress, '') AS PrimarySmtpAddress,
       nullif(UserPrincipalName, '') AS UserPrincipalName, nullif(RecipientTypeDetails, '') AS RecipientTypeDetails,
       nullif(Database, '') AS Database, nullif(ArchiveQuota, '') AS ArchiveQuota, nullif(MaxSendSize, '') AS MaxSendSize,
       CASE WHEN LitigationHoldEnabled THEN 'True' END AS LitigationHoldEnabled,
       CASE WHEN IsShared THEN 'True' END AS IsShared,
       nullif(ForwardingSmtpAddress, '') AS ForwardingSmtpAddress, WhenMailboxCreated,
       CASE WHEN len(EmailAddresses) > 0 THEN array_to_string(EmailAddresses, '|') END AS EmailAddresses,
       CASE WHEN len(GrantSendOnBehalfTo) > 0 THEN array_to_string(GrantSendOnBehalfTo, '|') END AS GrantSendOnBehalfTo,
       CASE WHEN len(Languages) > 0 THEN array_to_string(Languages, '|') END AS Languages
FROM mailboxes
