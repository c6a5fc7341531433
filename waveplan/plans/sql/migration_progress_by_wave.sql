-- Members whose mailbox has moved, is still on premises, or has none, per wave.
WITH pairs AS (
  SELECT DISTINCT u.k AS uk, w.Wave FROM (SELECT DISTINCT lower(trim(ObjectGUID)) AS k FROM user_master) u
  LEFT JOIN wave_members w ON lower(trim(w.ObjectGUID)) = u.k
), cls AS (
  SELECT lower(trim(Guid)) AS uk, bool_or(lower(RecipientTypeDetails) LIKE 'remote%') AS moved,
         bool_or(lower(RecipientType) LIKE '%mailbox%') AS onprem
  FROM recipients WHERE lower(rtrim(SourceOrganization)) = 'emd' GROUP BY 1
), j AS (
  SELECT pairs.Wave, coalesce(cls.moved, false) AS m, NOT coalesce(cls.moved, false) AND coalesce(cls.onprem, false) AS o
  FROM pairs LEFT JOIN cls ON cls.uk = pairs.uk
)
SELECT Wave, count(*) AS members, count(*) FILTER (WHERE m) AS moved, count(*) FILTER (WHERE o) AS on_premises,
       count(*) FILTER (WHERE NOT m AND NOT o) AS no_mailbox,
       CASE WHEN count(*) FILTER (WHERE m OR o) > 0
            THEN count(*) FILTER (WHERE m) / count(*) FILTER (WHERE m OR o) END AS moved_share
FROM j GROUP BY Wave
