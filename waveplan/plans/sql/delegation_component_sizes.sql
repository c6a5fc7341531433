-- Delegation components of each size and the users they hold.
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
)
SELECT component_size, count(DISTINCT component) AS components, count(*) AS users FROM sized GROUP BY 1
