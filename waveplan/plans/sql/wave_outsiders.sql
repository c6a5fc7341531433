-- Mailboxes outside wave 4.00 sharing delegate grants with its members, one row per direction.
WITH members AS (
  SELECT DISTINCT lower(rtrim(ObjectGUID)) AS g FROM wave_members WHERE Wave = 4.00
), e AS (
  SELECT * FROM recipients
  WHERE lower(rtrim(SourceOrganization)) = 'emd' AND RecipientType ILIKE '%mailbox%'
    AND NOT (RecipientTypeDetails ILIKE 'remote%')
), dg AS (
  SELECT lower(rtrim(TargetObjectGUID)) AS t, lower(rtrim(TrusteeObjectGUID)) AS r FROM grants
  WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
), conn AS (
  SELECT t AS o, 'Target' AS ConnectionType FROM dg
  WHERE r IN (SELECT g FROM members) AND t NOT IN (SELECT g FROM members)
  UNION ALL
  SELECT r AS o, 'Trustee' AS ConnectionType FROM dg
  WHERE t IN (SELECT g FROM members) AND r IS NOT NULL AND r NOT IN (SELECT g FROM members)
)
SELECT min(e.PrimarySmtpAddress) AS PrimarySMTPAddress, min(u.userPrincipalName) AS userPrincipalName,
       min(u.ObjectGUID) AS ObjectGUID, min(u.employeeNumber) AS employeeNumber, u.enabled,
       min(u.DistinguishedName) AS DistinguishedName, min(u.department) AS department, min(u.company) AS company,
       min(u.city) AS city, min(u.notes) AS Notes, min(e.RecipientTypeDetails) AS OPRecipientType,
       c.ConnectionType, count(*) AS ConnectionCount, w.Wave
FROM conn c
JOIN user_master u ON c.o = lower(rtrim(u.ObjectGUID))
JOIN e ON c.o = lower(rtrim(e.Guid))
LEFT JOIN wave_members w ON c.o = lower(rtrim(w.ObjectGUID))
-- Texts that differ in case or trailing spaces only are one group.
GROUP BY lower(rtrim(e.PrimarySmtpAddress)), lower(rtrim(u.userPrincipalName)), lower(rtrim(u.ObjectGUID)),
         lower(rtrim(u.employeeNumber)), u.enabled, lower(rtrim(u.DistinguishedName)), lower(rtrim(u.department)),
         lower(rtrim(u.company)), lower(rtrim(u.city)), lower(rtrim(u.notes)), lower(rtrim(e.RecipientTypeDetails)),
         c.ConnectionType, w.Wave
ORDER BY ConnectionCount DESC
