-- Users per department and wave, with each wave's share of the department.
WITH pairs AS (
  SELECT DISTINCT u.k AS uk, w.Wave FROM (SELECT DISTINCT lower(trim(ObjectGUID)) AS k FROM user_master) u
  LEFT JOIN wave_members w ON lower(trim(w.ObjectGUID)) = u.k
), u AS (
  SELECT DISTINCT lower(trim(ObjectGUID)) AS uk, nullif(lower(trim(department)), '') AS department FROM user_master
), j AS (SELECT u.department, pairs.Wave, u.uk FROM u JOIN pairs ON pairs.uk = u.uk),
t AS (SELECT department, count(DISTINCT uk) AS total FROM u GROUP BY department)
SELECT j.department, j.Wave, count(DISTINCT j.uk) AS users, count(DISTINCT j.uk) / max(t.total) AS share
FROM j JOIN t ON t.department IS NOT DISTINCT FROM j.department
GROUP BY j.department, j.Wave
