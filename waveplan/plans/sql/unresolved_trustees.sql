-- Per target, grants whose trustee resolved to no directory object.
SELECT lower(TargetObjectGUID) AS TargetObjectGUID, count(*) AS unresolved_rows,
       count(DISTINCT lower(trim(TrusteeIdentity))) AS distinct_identities,
       count(*) FILTER (WHERE lower(trim(PermissionType)) IN ('fullaccess', 'sendonbehalf')) AS delegate_rows,
       count(*) FILTER (WHERE lower(TrusteeIdentity) LIKE 's-1-%') AS sid_rows
FROM grants WHERE TrusteeObjectGUID IS NULL GROUP BY 1
