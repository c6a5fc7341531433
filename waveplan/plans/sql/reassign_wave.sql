-- Every plan row of a user named in a 'set' request moves to wave 9.00.
SELECT CASE WHEN lower(trim(ObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM wave_edits
                                             WHERE lower(trim(action)) = 'set' AND ObjectGUID IS NOT NULL)
            THEN CAST(9.00 AS DECIMAL(3,2)) ELSE Wave END AS Wave, ObjectGUID
FROM wave_members
