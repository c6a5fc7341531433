-- Members, mailboxes, sizes, disabled members and members without a cloud twin, per wave.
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
), pairs AS (
  SELECT DISTINCT u.k AS uk, w.Wave FROM (SELECT DISTINCT lower(trim(ObjectGUID)) AS k FROM user_master) u
  LEFT JOIN wave_members w ON lower(trim(w.ObjectGUID)) = u.k
),
u AS (SELECT DISTINCT ON (lower(trim(ObjectGUID))) lower(trim(ObjectGUID)) AS uk,
        lower(trim(msExchMailboxGUID)) AS mg, enabled FROM user_master),
facts AS (
  SELECT u.uk,
         EXISTS (SELECT 1 FROM e WHERE lower(trim(e.Guid)) = u.uk) AS has_e,
         EXISTS (SELECT 1 FROM e WHERE lower(trim(e.Guid)) = u.uk AND NOT EXISTS (
                   SELECT 1 FROM recipients o WHERE lower(rtrim(o.SourceOrganization)) = 'ol'
                     AND lower(trim(o.PrimarySmtpAddress)) = lower(trim(e.PrimarySmtpAddress)))) AS no_twin,
         coalesce((SELECT sum(TotalItemSizeInBytes) FROM stg WHERE lower(trim(stg.MailboxGuid)) = u.mg), 0) AS b,
         coalesce((SELECT sum(ItemCount) FROM stg WHERE lower(trim(stg.MailboxGuid)) = u.mg), 0) AS i,
         NOT coalesce(u.enabled, false) AS disabled
  FROM u
)
SELECT pairs.Wave, count(*) AS members, count(*) FILTER (WHERE has_e) AS mailboxes,
       CAST(sum(b) AS BIGINT) AS total_bytes, CAST(sum(i) AS BIGINT) AS total_items,
       count(*) FILTER (WHERE disabled) AS disabled, count(*) FILTER (WHERE no_twin) AS no_cloud_twin
FROM pairs JOIN facts ON facts.uk = pairs.uk GROUP BY pairs.Wave
