-- Pairs of users each holding a delegate right on the other's mailbox.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
), mw AS (SELECT lower(trim(ObjectGUID)) AS k, min(Wave) AS Wave FROM wave_members GROUP BY 1), d AS (SELECT DISTINCT t, r FROM de WHERE t <> r)
SELECT d.r AS user_a, d.t AS user_b, a.Wave AS wave_a, b.Wave AS wave_b,
       NOT coalesce(a.Wave = b.Wave, false) AS split
FROM d JOIN d d2 ON d2.t = d.r AND d2.r = d.t
LEFT JOIN mw a ON a.k = d.r LEFT JOIN mw b ON b.k = d.t
WHERE d.r < d.t
