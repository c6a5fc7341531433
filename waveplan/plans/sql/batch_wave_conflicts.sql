WITH plan AS (SELECT DISTINCT lower(trim(ObjectGUID)) AS k, Wave FROM wave_members),
members AS (SELECT DISTINCT BatchName, lower(trim(ObjectGUID)) AS k FROM batch_feed WHERE BatchName IS NOT NULL),
placed AS (SELECT * FROM members JOIN plan USING (k)),
votes AS (SELECT BatchName, Wave, count(*) AS n FROM placed GROUP BY ALL),
main AS (SELECT BatchName, Wave, n FROM votes
         QUALIFY row_number() OVER (PARTITION BY BatchName ORDER BY n DESC, Wave) = 1)
SELECT m.BatchName,
       (SELECT count(*) FROM members x WHERE x.BatchName = m.BatchName) AS mailboxes,
       (SELECT list(DISTINCT Wave ORDER BY Wave) FROM placed x WHERE x.BatchName = m.BatchName) AS waves,
       m.Wave AS main_wave, m.n AS in_main_wave,
       (SELECT list(DISTINCT k ORDER BY k) FROM placed x WHERE x.BatchName = m.BatchName AND x.Wave <> m.Wave) AS to_move,
       (SELECT count(*) FROM members x WHERE x.BatchName = m.BatchName AND k NOT IN (SELECT k FROM plan WHERE k IS NOT NULL)) AS unassigned
FROM main m
WHERE (SELECT count(DISTINCT Wave) FROM placed x WHERE x.BatchName = m.BatchName) >= 2
