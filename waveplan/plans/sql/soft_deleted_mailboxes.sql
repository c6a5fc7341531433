-- Soft-deleted mailbox copies and whether a live copy still exists.
SELECT MailboxGuid, Database, DisconnectDate,
       TRY_CAST(replace(regexp_extract(TotalItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS bytes,
       lower(MailboxGuid) IN (SELECT lower(MailboxGuid) FROM mailbox_stats
                              WHERE DisconnectReason IS NULL AND MailboxGuid IS NOT NULL) AS has_live_copy
FROM mailbox_stats WHERE lower(trim(DisconnectReason)) = 'softdeleted'
