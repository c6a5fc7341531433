-- SMTP addresses claimed by two or more directory objects.
WITH p AS (
  SELECT ObjectGUID, unnest(proxyAddresses) AS a FROM directory_users
), s AS (
  SELECT lower(trim(substr(a, instr(a, ':') + 1))) AS address, ObjectGUID,
         bool_or(split_part(a, ':', 1) = 'SMTP') AS prim
  FROM p WHERE instr(a, ':') > 0 AND lower(split_part(a, ':', 1)) = 'smtp' GROUP BY ALL
)
SELECT address, count(*) AS accounts, list_sort(list(ObjectGUID)) AS object_guids,
       count(*) FILTER (WHERE prim) AS primary_holders
FROM s GROUP BY address HAVING count(*) >= 2
