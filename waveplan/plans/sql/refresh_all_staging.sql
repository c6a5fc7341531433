-- Rows each staging table holds after a full refresh.
SELECT 'directory_users_staging' AS table_name, count(*) AS row_count FROM directory_users
WHERE sAMAccountType = 805306368
UNION ALL SELECT 'cloud_users_staging', count(*) FROM cloud_users
UNION ALL SELECT 'recipients_staging', count(*) FROM recipients WHERE lower(rtrim(SourceOrganization)) IN ('emd', 'ol')
UNION ALL SELECT 'mailboxes_staging', count(*) FROM mailboxes
UNION ALL SELECT 'mailbox_stats_staging', count(*) FROM mailbox_stats
  WHERE DatabaseName IN (SELECT Name FROM mail_databases WHERE Mounted)
    AND (DisconnectReason IS NULL OR lower(DisconnectReason) <> 'softdeleted')
UNION ALL SELECT 'permissions_staging', count(*) FROM grants
