-- Pairs joined only through an intermediate delegate.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
), d AS (SELECT DISTINCT t, r FROM de WHERE t <> r)
SELECT b.t AS target_guid, a.r AS trustee_guid, count(DISTINCT a.t) AS via_count
FROM d a JOIN d b ON b.r = a.t
WHERE a.r <> b.t AND NOT EXISTS (SELECT 1 FROM d x WHERE x.t = b.t AND x.r = a.r)
GROUP BY 1, 2
