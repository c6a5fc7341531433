-- Live and disconnected mailbox rows and bytes per database.
WITH s AS (
  SELECT *, TRY_CAST(replace(regexp_extract(TotalItemSize, '\(([0-9,]+) bytes\)', 1), ',', '') AS BIGINT) AS bytes
  FROM mailbox_stats
)
SELECT d.Name, d.Mounted AS mounted,
       count(s.DatabaseName) FILTER (WHERE s.DisconnectReason IS NULL) AS live_rows,
       CAST(coalesce(sum(s.bytes) FILTER (WHERE s.DisconnectReason IS NULL), 0) AS BIGINT) AS live_bytes,
       count(s.DatabaseName) FILTER (WHERE s.DisconnectReason IS NOT NULL) AS disconnected_rows,
       CAST(coalesce(sum(s.bytes) FILTER (WHERE s.DisconnectReason IS NOT NULL), 0) AS BIGINT) AS disconnected_bytes
FROM mail_databases d LEFT JOIN s ON s.DatabaseName = d.Name
GROUP BY d.Name, d.Mounted
