-- Each user account's match to cloud users through the expected anchor.
WITH acc AS (
  SELECT d.ObjectGUID, d.userPrincipalName, to_base64(unhex(substr(replace(d.ObjectGUID,'-',''),7,2)||substr(replace(d.ObjectGUID,'-',''),5,2)||substr(replace(d.ObjectGUID,'-',''),3,2)||substr(replace(d.ObjectGUID,'-',''),1,2)||substr(replace(d.ObjectGUID,'-',''),11,2)||substr(replace(d.ObjectGUID,'-',''),9,2)||substr(replace(d.ObjectGUID,'-',''),15,2)||substr(replace(d.ObjectGUID,'-',''),13,2)||substr(replace(d.ObjectGUID,'-',''),17,16))) AS anchor
  FROM directory_users d WHERE sAMAccountType = 805306368
), c AS (
  SELECT ImmutableId, count(*) FILTER (WHERE SoftDeletionTimestamp IS NULL) AS a,
         count(*) FILTER (WHERE SoftDeletionTimestamp IS NOT NULL) AS d,
         max(UserPrincipalName) FILTER (WHERE SoftDeletionTimestamp IS NULL) AS upn
  FROM cloud_users WHERE ImmutableId IS NOT NULL GROUP BY ImmutableId
)
SELECT acc.ObjectGUID, acc.anchor, coalesce(c.a, 0) AS cloud_active, coalesce(c.d, 0) AS cloud_deleted,
       CASE WHEN coalesce(c.a, 0) = 1 THEN 'matched' WHEN c.a > 1 THEN 'duplicate'
            WHEN coalesce(c.d, 0) > 0 THEN 'deleted_only' ELSE 'missing' END AS status,
       CASE WHEN coalesce(c.a, 0) = 1
            THEN coalesce(lower(trim(acc.userPrincipalName)) = lower(trim(c.upn)), false) END AS upn_match
FROM acc LEFT JOIN c ON c.ImmutableId = acc.anchor
