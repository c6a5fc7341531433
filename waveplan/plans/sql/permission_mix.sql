-- Grant, target and trustee counts per organisation, right and assignment.
SELECT SourceExchangeOrganization, PermissionType, AssignmentType, count(*) AS grant_rows,
       count(DISTINCT lower(TargetObjectGUID)) AS targets, count(DISTINCT lower(TrusteeObjectGUID)) AS trustees,
       count(*) FILTER (WHERE TrusteeObjectGUID IS NULL) AS unresolved_rows
FROM grants GROUP BY ALL
