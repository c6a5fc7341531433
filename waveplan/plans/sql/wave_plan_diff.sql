-- Users whose plan rows the request log would add, remove or move, compared as multisets of waves.
WITH v AS (
  SELECT *, lower(trim(action)) AS a, lower(trim(ObjectGUID)) AS k,
         CASE WHEN regexp_full_match(trim(wave_text), '[0-9]+(\.[0-9]{1,2})?')
               AND TRY_CAST(trim(wave_text) AS DECIMAL(38,2)) <= 9.99
              THEN CAST(trim(wave_text) AS DECIMAL(3,2)) END AS w
  FROM wave_edits
), rows_ AS (
  SELECT Wave, ObjectGUID, NULL::TIMESTAMP AS t, NULL::BIGINT AS id FROM wave_members
  UNION ALL
  SELECT w, k, requested_at, edit_id FROM v WHERE a = 'add' AND w IS NOT NULL
), sets AS (
  SELECT k, requested_at AS t, edit_id AS id, w FROM v WHERE a = 'set' AND w IS NOT NULL
), after AS (
  SELECT coalesce((SELECT s.w FROM sets s
                    WHERE s.k = lower(trim(r.ObjectGUID))
                      AND (r.t IS NULL OR (s.t, s.id) > (r.t, r.id))
                    ORDER BY s.t DESC, s.id DESC LIMIT 1), r.Wave) AS Wave,
         r.ObjectGUID
  FROM rows_ r
), b AS (
  SELECT lower(trim(ObjectGUID)) AS ObjectGUID, list_sort(list(Wave)) AS waves_before FROM wave_members GROUP BY 1
), a AS (
  SELECT lower(trim(ObjectGUID)) AS ObjectGUID, list_sort(list(Wave)) AS waves_after FROM after GROUP BY 1
)
SELECT coalesce(b.ObjectGUID, a.ObjectGUID) AS ObjectGUID, b.waves_before, a.waves_after,
       CASE WHEN b.ObjectGUID IS NULL THEN 'added' WHEN a.ObjectGUID IS NULL THEN 'removed' ELSE 'moved' END AS change
FROM b FULL OUTER JOIN a ON a.ObjectGUID = b.ObjectGUID
WHERE b.ObjectGUID IS NULL OR a.ObjectGUID IS NULL OR b.waves_before <> a.waves_after
