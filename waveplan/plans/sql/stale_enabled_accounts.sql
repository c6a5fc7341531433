-- Enabled user accounts with no logon in the 90 days before 2026-11-30.
SELECT ObjectGUID, sAMAccountName, LastLogonDate,
       CAST(floor(epoch_us(TIMESTAMP '2026-11-30 00:00:00' - LastLogonDate) / 86400000000) AS INTEGER) AS days_since
FROM directory_users
WHERE sAMAccountType = 805306368 AND enabled
  AND (LastLogonDate IS NULL OR LastLogonDate < TIMESTAMP '2026-11-30 00:00:00' - INTERVAL 90 DAY)
