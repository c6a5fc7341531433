-- Users whose plan rows repeat or place them in several waves.
SELECT lower(trim(ObjectGUID)) AS ObjectGUID, count(*) AS rows, list_sort(list(DISTINCT Wave)) AS waves,
       CASE WHEN count(DISTINCT Wave) >= 2 THEN 'conflict' ELSE 'repeat' END AS kind,
       lower(trim(ObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master) AS known
FROM wave_members GROUP BY 1 HAVING count(*) > 1
