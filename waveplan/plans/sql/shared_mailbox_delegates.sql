-- Delegates of every on-premises shared or room mailbox, with both waves.
WITH mw AS (SELECT lower(trim(ObjectGUID)) AS k, min(Wave) AS Wave FROM wave_members GROUP BY 1), sh AS (
  SELECT lower(trim(Guid)) AS mailbox_guid, min(PrimarySmtpAddress) AS mailbox_address FROM recipients
  WHERE lower(rtrim(SourceOrganization)) = 'emd' AND lower(rtrim(RecipientTypeDetails)) IN ('sharedmailbox', 'roommailbox')
  GROUP BY 1
), u AS (SELECT lower(trim(ObjectGUID)) AS k, min(userPrincipalName) AS upn FROM user_master GROUP BY 1),
g AS (
  SELECT lower(trim(TargetObjectGUID)) AS m, lower(trim(TrusteeObjectGUID)) AS d, PermissionType FROM grants
  WHERE lower(rtrim(PermissionType)) IN ('fullaccess', 'sendonbehalf')
)
SELECT g.m AS mailbox_guid, sh.mailbox_address, g.d AS delegate_guid, u.upn AS delegate_upn,
       a.Wave AS mailbox_wave, b.Wave AS delegate_wave, coalesce(a.Wave = b.Wave, false) AS same_wave,
       array_to_string(list_sort(list(DISTINCT g.PermissionType)), ',') AS rights, count(*) AS grant_rows
FROM g JOIN sh ON sh.mailbox_guid = g.m JOIN u ON u.k = g.d
LEFT JOIN mw a ON a.k = g.m LEFT JOIN mw b ON b.k = g.d
WHERE g.m <> g.d
GROUP BY ALL
