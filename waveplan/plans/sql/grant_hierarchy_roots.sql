-- Root grant and depth of every inherited grant's parent chain, walked one parent at a time.
WITH RECURSIVE e AS (
  SELECT DISTINCT PermissionIdentity AS p, ParentPermissionIdentity AS q FROM grants
), n AS (
  SELECT p, count(DISTINCT q) AS nq, max(q) AS parent FROM e GROUP BY p
), walk(start, cur, depth, path, bad) AS (
  SELECT p, parent, 1, [p], nq > 1 FROM n WHERE parent IS NOT NULL
  UNION ALL
  SELECT w.start, x.parent, w.depth + 1, list_append(w.path, w.cur), false
  FROM walk w JOIN n x ON x.p = w.cur
  WHERE NOT w.bad AND x.nq = 1 AND NOT list_contains(list_append(w.path, w.cur), x.parent)
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(bad) AS bad FROM walk GROUP BY start
), resolved AS (
  SELECT l.start, l.depth,
         CASE WHEN l.bad THEN false WHEN x.p IS NULL THEN true WHEN x.nq > 1 THEN false
              WHEN x.parent IS NULL THEN true ELSE false END AS ok, l.cur
  FROM last l LEFT JOIN n x ON x.p = l.cur
)
SELECT start AS permission_id, CASE WHEN ok THEN cur END AS root_id, CASE WHEN ok THEN CAST(depth AS INTEGER) END AS depth
FROM resolved
