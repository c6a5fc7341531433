-- IDs for users the next sync inserts: above the master's largest ID, in GUID order.
WITH new AS (
  SELECT DISTINCT lower(ObjectGUID) AS ObjectGUID FROM directory_users
  WHERE sAMAccountType = 805306368
    AND lower(rtrim(ObjectGUID)) NOT IN (SELECT lower(rtrim(ObjectGUID)) FROM user_master)
)
SELECT ObjectGUID, (SELECT coalesce(max(ID), 0) FROM user_master) + row_number() OVER (ORDER BY ObjectGUID) AS ID
FROM new
