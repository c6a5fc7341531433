-- Grants whose target, or non-NULL trustee, is neither a user account nor a recipient.
WITH known AS (
  SELECT lower(trim(ObjectGUID)) AS k FROM directory_users WHERE sAMAccountType = 805306368
  UNION SELECT lower(trim(Guid)) FROM recipients
), g AS (
  SELECT *, lower(trim(TargetObjectGUID)) NOT IN (SELECT k FROM known WHERE k IS NOT NULL) AS tm,
         TrusteeObjectGUID IS NOT NULL
           AND lower(trim(TrusteeObjectGUID)) NOT IN (SELECT k FROM known WHERE k IS NOT NULL) AS rm
  FROM grants
)
SELECT PermissionIdentity, PermissionType, TargetObjectGUID, TrusteeObjectGUID, TrusteeIdentity,
       CASE WHEN tm AND rm THEN 'both' WHEN tm THEN 'target' ELSE 'trustee' END AS missing
FROM g WHERE tm OR rm
