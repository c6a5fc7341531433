-- On-premises mailboxes of users with no wave, with size and delegation counts.
WITH stg AS (WITH live AS (
  SELECT s.*,
         TRY_CAST(replace(regexp_extract(TotalItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS tb,
         TRY_CAST(replace(regexp_extract(TotalDeletedItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS db
  FROM mailbox_stats s
  WHERE DatabaseName IN (SELECT Name FROM mail_databases WHERE Mounted)
    AND (DisconnectReason IS NULL OR lower(DisconnectReason) <> 'softdeleted')
)
SELECT nullif(MailboxGuid, '') AS MailboxGuid, nullif(DisplayName, '') AS DisplayName,
       nullif(Database, '') AS Database, nullif(DatabaseName, '') AS DatabaseName,
       nullif(ServerName, '') AS ServerName, nullif(ItemCount, 0) AS ItemCount,
       nullif(DeletedItemCount, 0) AS DeletedItemCount, nullif(AssociatedItemCount, 0) AS AssociatedItemCount,
       nullif(TotalItemSize, '') AS TotalItemSize, nullif(TotalDeletedItemSize, '') AS TotalDeletedItemSize,
       CASE WHEN IsArchiveMailbox THEN true END AS IsArchiveMailbox,
       CASE WHEN IsQuarantined THEN true END AS IsQuarantined,
       CASE WHEN IsValid THEN true END AS IsValid,
       nullif(DisconnectReason, '') AS DisconnectReason, DisconnectDate, LastLogonTime,
       nullif(LastLoggedOnUserAccount, '') AS LastLoggedOnUserAccount,
       nullif(StorageLimitStatus, '') AS StorageLimitStatus,
       nullif(tb, 0) AS TotalItemSizeInBytes, nullif(db, 0) AS TotalDeletedItemSizeInBytes,
       nullif(CAST(CAST(round_even(CAST(tb AS FLOAT) / CAST(1073741824 AS DOUBLE), 3) AS DECIMAL(9,3)) AS DECIMAL(6,2)), 0)
         AS TotalItemSizeInGB,
       nullif(CAST(CAST(round_even(CAST(db AS FLOAT) / CAST(1073741824 AS DOUBLE), 3) AS DECIMAL(9,3)) AS DECIMAL(6,2)), 0)
         AS TotalDeletedItemSizeInGB,
       'EMD' AS SourceOrganization
FROM live), e AS (
  SELECT * FROM recipients
  WHERE lower(rtrim(SourceOrganization)) = 'emd' AND RecipientType ILIKE '%mailbox%'
    AND NOT (RecipientTypeDetails ILIKE 'remote%')
),
dg AS (
  SELECT DISTINCT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r FROM grants
  WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
    AND lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TargetObjectGUID)) <> lower(trim(TrusteeObjectGUID))
)
SELECT lower(trim(u.ObjectGUID)) AS ObjectGUID, u.userPrincipalName,
       (SELECT min(PrimarySmtpAddress) FROM e WHERE lower(trim(e.Guid)) = lower(trim(u.ObjectGUID))) AS PrimarySmtpAddress,
       (SELECT min(RecipientTypeDetails) FROM e WHERE lower(trim(e.Guid)) = lower(trim(u.ObjectGUID))) AS RecipientTypeDetails,
       u.department,
       CAST(coalesce((SELECT sum(TotalItemSizeInBytes) FROM stg
                      WHERE lower(trim(stg.MailboxGuid)) = lower(trim(u.msExchMailboxGUID))), 0) AS BIGINT) AS total_bytes,
       (SELECT count(*) FROM dg WHERE dg.t = lower(trim(u.ObjectGUID))) AS delegates,
       (SELECT count(*) FROM dg WHERE dg.r = lower(trim(u.ObjectGUID))) AS delegated_to
FROM user_master u
WHERE EXISTS (SELECT 1 FROM e WHERE lower(trim(e.Guid)) = lower(trim(u.ObjectGUID)))
  AND lower(trim(u.ObjectGUID)) NOT IN (SELECT lower(trim(ObjectGUID)) FROM wave_members)
