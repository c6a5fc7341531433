-- The 50 largest live mailboxes with their owners.
WITH live AS (
  SELECT *, TRY_CAST(replace(regexp_extract(TotalItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS bytes
  FROM mailbox_stats
  WHERE DatabaseName IN (SELECT Name FROM mail_databases WHERE Mounted)
    AND (DisconnectReason IS NULL OR lower(DisconnectReason) <> 'softdeleted')
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY bytes DESC, lower(MailboxGuid), Database) AS INTEGER) AS rank,
         MailboxGuid, Database, bytes, IsArchiveMailbox
  FROM live WHERE bytes IS NOT NULL
)
SELECT rank, MailboxGuid, Database, bytes, IsArchiveMailbox,
       (SELECT min(u.ObjectGUID) FROM user_master u
         WHERE lower(trim(u.msExchMailboxGUID)) = lower(trim(ranked.MailboxGuid))
            OR lower(trim(u.msExchArchiveGUID)) = lower(trim(ranked.MailboxGuid))) AS owner
FROM ranked WHERE rank <= 50 ORDER BY rank
