-- Archive quota and maximum send size in bytes, with unlimited flags.
SELECT Guid, SourceOrganization,
       TRY_CAST(replace(regexp_extract(ArchiveQuota, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS archive_quota_bytes,
       lower(trim(ArchiveQuota)) = 'unlimited' AS archive_quota_unlimited,
       TRY_CAST(replace(regexp_extract(MaxSendSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS max_send_bytes,
       lower(trim(MaxSendSize)) = 'unlimited' AS max_send_unlimited
FROM mailboxes
