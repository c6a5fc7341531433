-- Live statistics of mounted databases with sizes in bytes and gigabytes, falsy values cleared.
WITH live AS (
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
FROM live
