-- Top targets once the whole permission feed has streamed in: the same rows as the batch report.
WITH g AS (
  SELECT * FROM grants
  WHERE lower(TargetDistinguishedName) NOT LIKE '%quest%'
    AND lower(TrusteeDistinguishedName) NOT LIKE '%quest%'
    AND lower(rtrim(PermissionType)) IN ('sendonbehalf', 'fullaccess', 'none')
    AND lower(rtrim(AssignmentType)) IN ('direct', 'none')
    AND lower(TrusteeRecipientType) NOT LIKE '%group'
    AND lower(rtrim(TrusteeRecipientTypeDetails)) <> 'remoteusermailbox'
    AND lower(rtrim(TargetRecipientTypeDetails)) <> 'remoteusermailbox'
), j AS (
  SELECT g.*, u.enabled AS TargetEnabled
  FROM g JOIN user_master u ON lower(rtrim(g.TargetObjectGUID)) = lower(rtrim(u.ObjectGUID))
  WHERE u.enabled IS NOT NULL
)
SELECT count(TrusteeObjectGUID) AS TrusteeCount,
       min(TargetDistinguishedName) AS TargetDistinguishedName,
       min(TargetObjectGUID) AS TargetObjectGUID,
       min(TargetPrimarySMTPAddress) AS TargetPrimarySMTPAddress,
       min(TargetRecipientType) AS TargetRecipientType,
       min(TargetRecipientTypeDetails) AS TargetRecipientTypeDetails,
       TargetEnabled
FROM j
GROUP BY lower(rtrim(TargetDistinguishedName)), lower(rtrim(TargetObjectGUID)),
         lower(rtrim(TargetPrimarySMTPAddress)), lower(rtrim(TargetRecipientType)),
         lower(rtrim(TargetRecipientTypeDetails)), TargetEnabled
HAVING count(TrusteeObjectGUID) >= 10
ORDER BY TrusteeCount DESC
