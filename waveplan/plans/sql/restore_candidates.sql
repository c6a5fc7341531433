-- Soft-deleted cloud users anchored to an account that has no active cloud user.
WITH acc AS (
  SELECT d.ObjectGUID, to_base64(unhex(substr(replace(d.ObjectGUID,'-',''),7,2)||substr(replace(d.ObjectGUID,'-',''),5,2)||substr(replace(d.ObjectGUID,'-',''),3,2)||substr(replace(d.ObjectGUID,'-',''),1,2)||substr(replace(d.ObjectGUID,'-',''),11,2)||substr(replace(d.ObjectGUID,'-',''),9,2)||substr(replace(d.ObjectGUID,'-',''),15,2)||substr(replace(d.ObjectGUID,'-',''),13,2)||substr(replace(d.ObjectGUID,'-',''),17,16))) AS anchor FROM directory_users d WHERE sAMAccountType = 805306368
), cand AS (
  SELECT c.ObjectId, c.UserPrincipalName, c.ImmutableId, c.SoftDeletionTimestamp, acc.ObjectGUID
  FROM cloud_users c JOIN acc ON c.ImmutableId = acc.anchor
  WHERE c.SoftDeletionTimestamp IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM cloud_users a WHERE a.SoftDeletionTimestamp IS NULL AND a.ImmutableId = acc.anchor)
)
SELECT *, row_number() OVER (PARTITION BY ImmutableId ORDER BY SoftDeletionTimestamp DESC, ObjectId) = 1 AS newest
FROM cand
