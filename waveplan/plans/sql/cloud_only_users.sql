-- Active cloud users with no anchor, or an anchor that no user account has.
WITH acc AS (
  SELECT to_base64(unhex(substr(replace(d.ObjectGUID,'-',''),7,2)||substr(replace(d.ObjectGUID,'-',''),5,2)||substr(replace(d.ObjectGUID,'-',''),3,2)||substr(replace(d.ObjectGUID,'-',''),1,2)||substr(replace(d.ObjectGUID,'-',''),11,2)||substr(replace(d.ObjectGUID,'-',''),9,2)||substr(replace(d.ObjectGUID,'-',''),15,2)||substr(replace(d.ObjectGUID,'-',''),13,2)||substr(replace(d.ObjectGUID,'-',''),17,16))) AS anchor FROM directory_users d WHERE sAMAccountType = 805306368
)
SELECT ObjectId, UserPrincipalName, ImmutableId, IsLicensed, UserType,
       CASE WHEN ImmutableId IS NULL OR ImmutableId = '' THEN 'no_anchor' ELSE 'unknown_anchor' END AS reason
FROM cloud_users
WHERE SoftDeletionTimestamp IS NULL
  AND (ImmutableId IS NULL OR ImmutableId = '' OR ImmutableId NOT IN (SELECT anchor FROM acc))
