-- Group-derived grants per group, target and right.
SELECT lower(trim(TrusteeGroupObjectGUID)) AS group_guid, lower(trim(TargetObjectGUID)) AS target_guid,
       PermissionType, count(*) AS member_rows, count(DISTINCT lower(TrusteeObjectGUID)) AS members,
       count(*) FILTER (WHERE TrusteeObjectGUID IS NULL) AS unresolved_members,
       lower(trim(TrusteeGroupObjectGUID)) IN (SELECT lower(trim(Guid)) FROM recipients
                                              WHERE lower(RecipientType) LIKE '%group' AND Guid IS NOT NULL)
         AS group_known
FROM grants WHERE TrusteeGroupObjectGUID IS NOT NULL GROUP BY 1, 2, 3
