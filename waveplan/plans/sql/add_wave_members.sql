-- The plan plus one row per valid 'add' request.
SELECT Wave, ObjectGUID FROM wave_members
UNION ALL
SELECT CAST(trim(wave_text) AS DECIMAL(3,2)) AS Wave, lower(trim(ObjectGUID)) AS ObjectGUID FROM wave_edits
WHERE lower(trim(action)) = 'add' AND regexp_full_match(trim(wave_text), '[0-9]+(\.[0-9]{1,2})?')
  AND CAST(trim(wave_text) AS DECIMAL(38,2)) <= 9.99
