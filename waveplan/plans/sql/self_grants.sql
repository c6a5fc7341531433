-- Grants a mailbox holds on itself, per mailbox and right.
SELECT lower(trim(TargetObjectGUID)) AS ObjectGUID, PermissionType, count(*) AS grant_rows
FROM grants WHERE lower(trim(TrusteeObjectGUID)) = lower(trim(TargetObjectGUID))
GROUP BY ALL
