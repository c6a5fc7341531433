-- Delegate grants between every pair of waves, unassigned (NULL) included.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
),
m AS (SELECT DISTINCT lower(trim(ObjectGUID)) AS k, Wave FROM wave_members
      WHERE lower(trim(ObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master))
SELECT a.Wave AS target_wave, b.Wave AS trustee_wave, count(*) AS grants, count(DISTINCT (de.t, de.r)) AS pairs
FROM de LEFT JOIN m a ON a.k = de.t LEFT JOIN m b ON b.k = de.r
GROUP BY 1, 2
