-- Wave most voted for by each unassigned user's delegation peers.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
),
un AS (SELECT DISTINCT lower(trim(ObjectGUID)) AS k FROM user_master
       WHERE lower(trim(ObjectGUID)) NOT IN (SELECT lower(trim(ObjectGUID)) FROM wave_members)),
ln AS (SELECT t AS u, r AS p FROM de WHERE t <> r UNION ALL SELECT r AS u, t AS p FROM de WHERE t <> r),
pw AS (SELECT DISTINCT lower(trim(ObjectGUID)) AS p, Wave FROM wave_members),
v AS (SELECT ln.u, pw.Wave, count(*) AS votes FROM ln JOIN pw ON pw.p = ln.p WHERE ln.u IN (SELECT k FROM un) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY votes DESC, Wave) AS rn, sum(votes) OVER (PARTITION BY u) AS tv FROM v)
SELECT u AS ObjectGUID, Wave AS suggested_wave, votes, CAST(tv AS BIGINT) AS total_votes FROM r WHERE rn = 1
