-- The plan after applying every valid request in (requested_at, edit_id) order: each row ends with the wave of
-- the last 'set' for its user requested after the row was created, else keeps its own wave.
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
)
SELECT coalesce((SELECT s.w FROM sets s
                  WHERE s.k = lower(trim(r.ObjectGUID))
                    AND (r.t IS NULL OR (s.t, s.id) > (r.t, r.id))
                  ORDER BY s.t DESC, s.id DESC LIMIT 1), r.Wave) AS Wave,
       r.ObjectGUID
FROM rows_ r
