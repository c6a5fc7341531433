-- Live statistics that belong to no user as primary or archive mailbox.
WITH live AS (
  SELECT *, TRY_CAST(replace(regexp_extract(TotalItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS bytes
  FROM mailbox_stats
  WHERE DatabaseName IN (SELECT Name FROM mail_databases WHERE Mounted)
    AND (DisconnectReason IS NULL OR lower(DisconnectReason) <> 'softdeleted')
)
SELECT MailboxGuid, DisplayName, Database, IsArchiveMailbox, DisconnectReason, bytes FROM live
WHERE NOT EXISTS (SELECT 1 FROM user_master u
                  WHERE lower(trim(u.msExchMailboxGUID)) = lower(trim(live.MailboxGuid))
                     OR lower(trim(u.msExchArchiveGUID)) = lower(trim(live.MailboxGuid)))
