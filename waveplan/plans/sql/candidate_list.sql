-- The candidate list, with the peer lists written as correlated subqueries.
WITH st AS (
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
),
e AS (
  SELECT * FROM recipients
  WHERE lower(rtrim(SourceOrganization)) = 'emd' AND RecipientType ILIKE '%mailbox%'
    AND NOT (RecipientTypeDetails ILIKE 'remote%')
), ol AS (
  SELECT * FROM recipients WHERE lower(rtrim(SourceOrganization)) = 'ol'
), dg AS (
  SELECT lower(rtrim(TargetObjectGUID)) AS t, lower(rtrim(TrusteeObjectGUID)) AS r FROM grants
  WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
), peer AS (
  SELECT lower(rtrim(u.ObjectGUID)) AS p, u.userPrincipalName AS name, w.Wave AS pw,
         '| ' || replace(replace(replace(u.userPrincipalName, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
           || ' ' || coalesce(CAST(w.Wave AS VARCHAR), '') AS item
  FROM user_master u LEFT JOIN wave_members w ON lower(rtrim(w.ObjectGUID)) = lower(rtrim(u.ObjectGUID))
), base AS (
  SELECT e.PrimarySmtpAddress AS PrimarySMTPAddress, u.userPrincipalName, u.ObjectGUID, u.employeeNumber,
         u.enabled, u.DistinguishedName, u.department, u.company, u.city, u.notes AS Notes,
         e.RecipientTypeDetails AS OPRecipientType, ol.RecipientTypeDetails AS EOLRecipientType,
         ol.PrimarySmtpAddress AS EOLPrimarySMTP, st.ItemCount, st.TotalItemSizeInGB, st.DeletedItemCount,
         st.TotalDeletedItemSizeInGB, w.Wave, lower(rtrim(u.ObjectGUID)) AS uk
  FROM e
  JOIN user_master u ON lower(rtrim(e.Guid)) = lower(rtrim(u.ObjectGUID))
  LEFT JOIN ol ON lower(rtrim(e.PrimarySmtpAddress)) = lower(rtrim(ol.PrimarySmtpAddress))
  LEFT JOIN st ON lower(rtrim(u.msExchMailboxGUID)) = lower(rtrim(st.MailboxGuid))
  LEFT JOIN wave_members w ON lower(rtrim(u.ObjectGUID)) = lower(rtrim(w.ObjectGUID))
)
SELECT PrimarySMTPAddress, userPrincipalName, ObjectGUID, employeeNumber, enabled, DistinguishedName,
       department, company, city, Notes, OPRecipientType, EOLRecipientType, EOLPrimarySMTP, ItemCount,
       TotalItemSizeInGB, DeletedItemCount, TotalDeletedItemSizeInGB,
       (SELECT substring(string_agg(DISTINCT peer.item, '' ORDER BY peer.item), 2)
          FROM dg JOIN peer ON peer.p = dg.r
         WHERE dg.t = base.uk AND (peer.pw IS NULL OR peer.pw <> base.Wave)) AS TrusteeAndWave,
       (SELECT count(DISTINCT peer.name)
          FROM dg JOIN peer ON peer.p = dg.r
         WHERE dg.t = base.uk AND (peer.pw IS NULL OR peer.pw <> base.Wave)) AS TrusteeCount,
       (SELECT substring(string_agg(DISTINCT peer.item, '' ORDER BY peer.item), 2)
          FROM dg JOIN peer ON peer.p = dg.t
         WHERE dg.r = base.uk AND (peer.pw IS NULL OR peer.pw <> base.Wave)) AS TargetAndWave,
       (SELECT count(DISTINCT peer.name)
          FROM dg JOIN peer ON peer.p = dg.t
         WHERE dg.r = base.uk AND (peer.pw IS NULL OR peer.pw <> base.Wave)) AS TargetCount,
       Wave
FROM base
ORDER BY Wave NULLS FIRST
