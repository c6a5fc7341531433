-- Trustees holding at least 10 reportable grants, joined to the user master on the trustee GUID.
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
  SELECT g.*, u.enabled AS TrusteeEnabled
  FROM g JOIN user_master u ON lower(rtrim(g.TrusteeObjectGUID)) = lower(rtrim(u.ObjectGUID))
  WHERE u.enabled IS NOT NULL
)
SELECT count(PermissionType) AS TargetCount,
       min(TrusteeDistinguishedName) AS TrusteeDistinguishedName,
       min(TrusteeObjectGUID) AS TrusteeObjectGUID,
       min(TrusteePrimarySMTPAddress) AS TrusteePrimarySMTPAddress,
       TrusteeEnabled,
       min(TrusteeRecipientType) AS TrusteeRecipientType,
       min(TrusteeRecipientTypeDetails) AS TrusteeRecipientTypeDetails
FROM j
GROUP BY lower(rtrim(TrusteeDistinguishedName)), lower(rtrim(TrusteeObjectGUID)),
         lower(rtrim(TrusteePrimarySMTPAddress)), TrusteeEnabled, lower(rtrim(TrusteeRecipientType)),
         lower(rtrim(TrusteeRecipientTypeDetails))
HAVING count(PermissionType) >= 10
ORDER BY TargetCount DESC
