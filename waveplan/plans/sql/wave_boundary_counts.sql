-- Per wave: members, internal and crossing delegate grants, outside users reached.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
),
m AS (SELECT DISTINCT lower(trim(ObjectGUID)) AS k, Wave FROM wave_members
      WHERE lower(trim(ObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)),
w AS (SELECT DISTINCT Wave FROM wave_members),
x AS (
  SELECT w.Wave, de.t, de.r,
         EXISTS (SELECT 1 FROM m WHERE m.k = de.t AND m.Wave = w.Wave) AS ti,
         EXISTS (SELECT 1 FROM m WHERE m.k = de.r AND m.Wave = w.Wave) AS ri
  FROM w, de
)
SELECT w.Wave,
       (SELECT count(*) FROM m WHERE m.Wave = w.Wave) AS members,
       (SELECT count(*) FROM x WHERE x.Wave = w.Wave AND ti AND ri) AS internal_grants,
       (SELECT count(*) FROM x WHERE x.Wave = w.Wave AND ti <> ri) AS crossing_grants,
       (SELECT count(DISTINCT CASE WHEN ti THEN r ELSE t END) FROM x WHERE x.Wave = w.Wave AND ti <> ri) AS outside_users
FROM w
