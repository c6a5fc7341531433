-- Distinct delegation pairs between known users over grants of any right.
WITH ke AS (
  SELECT lower(trim(TargetObjectGUID)) AS t, lower(trim(TrusteeObjectGUID)) AS r, PermissionType, AssignmentType
  FROM grants
  WHERE lower(trim(TargetObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
    AND lower(trim(TrusteeObjectGUID)) IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
), de AS (
  SELECT * FROM ke WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
)
SELECT t AS target_guid, r AS trustee_guid, array_to_string(list_sort(list(DISTINCT PermissionType)), ',') AS rights,
       count(*) AS grant_rows, bool_or(lower(trim(AssignmentType)) = 'direct') AS direct, t = r AS self
FROM ke GROUP BY t, r
