-- Components of two or more users split over waves or only partly assigned.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT lower(trim(ObjectGUID)) AS k FROM user_master WHERE ObjectGUID IS NOT NULL
), e AS (
  SELECT DISTINCT lower(trim(TargetObjectGUID)) AS a, lower(trim(TrusteeObjectGUID)) AS b FROM grants
  WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
    AND lower(trim(TargetObjectGUID)) IN (SELECT k FROM nodes) AND lower(trim(TrusteeObjectGUID)) IN (SELECT k FROM nodes)
), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(n, l) AS (
  SELECT k, k FROM nodes
  UNION
  SELECT u.b, reach.l FROM reach JOIN u ON u.a = reach.n
), comp AS (
  SELECT n AS ObjectGUID, min(l) AS component FROM reach GROUP BY n
), sized AS (
  SELECT ObjectGUID, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
), mw AS (
  SELECT DISTINCT lower(trim(ObjectGUID)) AS k, Wave FROM wave_members
), per AS (
  SELECT s.component, s.ObjectGUID, count(mw.Wave) AS nw FROM sized s LEFT JOIN mw ON mw.k = s.ObjectGUID
  WHERE s.component_size >= 2 GROUP BY 1, 2
), agg AS (
  SELECT per.component, count(*) AS size, count(*) FILTER (WHERE nw = 0) AS unassigned,
         (SELECT list_sort(list(DISTINCT mw.Wave)) FROM sized s2 JOIN mw ON mw.k = s2.ObjectGUID
           WHERE s2.component = per.component) AS waves
  FROM per GROUP BY per.component
)
SELECT component, size, coalesce(waves, []) AS waves, unassigned FROM agg
WHERE len(coalesce(waves, [])) >= 2 OR (len(coalesce(waves, [])) >= 1 AND unassigned > 0)
