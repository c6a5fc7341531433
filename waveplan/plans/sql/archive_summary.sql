-- Primary and archive sizes of every user with an archive mailbox.
WITH live AS (
  SELECT *, TRY_CAST(replace(regexp_extract(TotalItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS bytes
  FROM mailbox_stats
  WHERE DatabaseName IN (SELECT Name FROM mail_databases WHERE Mounted)
    AND (DisconnectReason IS NULL OR lower(DisconnectReason) <> 'softdeleted')
)
SELECT u.ObjectGUID,
       (SELECT count(*) FROM live WHERE lower(trim(MailboxGuid)) = lower(trim(u.msExchArchiveGUID))) AS archive_rows,
       CAST(coalesce((SELECT sum(bytes) FROM live WHERE lower(trim(MailboxGuid)) = lower(trim(u.msExchArchiveGUID))), 0)
            AS BIGINT) AS archive_bytes,
       CAST(coalesce((SELECT sum(bytes) FROM live WHERE lower(trim(MailboxGuid)) = lower(trim(u.msExchMailboxGUID))), 0)
            AS BIGINT) AS primary_bytes
FROM user_master u WHERE u.msExchArchiveGUID IS NOT NULL
