-- The 100 users sharing delegate grants with the most distinct other users.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
), e AS (SELECT * FROM de WHERE t <> r),
p AS (SELECT u, count(DISTINCT o) AS peers FROM (SELECT t AS u, r AS o FROM e UNION ALL SELECT r, t FROM e) GROUP BY u),
rk AS (SELECT CAST(row_number() OVER (ORDER BY peers DESC, u) AS INTEGER) AS rank, u, peers FROM p)
SELECT rank, u AS ObjectGUID,
       (SELECT min(userPrincipalName) FROM user_master WHERE lower(trim(ObjectGUID)) = rk.u) AS userPrincipalName, peers,
       (SELECT count(*) FROM e WHERE e.t = rk.u) AS grants_as_target,
       (SELECT count(*) FROM e WHERE e.r = rk.u) AS grants_as_trustee
FROM rk WHERE rank <= 100 ORDER BY rank
