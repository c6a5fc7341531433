-- On-premises mailboxes whose GUID matches no user in the master.
WITH e AS (
  SELECT * FROM recipients
  WHERE lower(rtrim(SourceOrganization)) = 'emd' AND RecipientType ILIKE '%mailbox%'
    AND NOT (RecipientTypeDetails ILIKE 'remote%')
)
SELECT lower(trim(Guid)) AS Guid, min(PrimarySmtpAddress) AS PrimarySmtpAddress,
       min(RecipientTypeDetails) AS RecipientTypeDetails, count(*) AS e_rows
FROM e WHERE Guid IS NOT NULL
  AND lower(trim(Guid)) NOT IN (SELECT lower(trim(ObjectGUID)) FROM user_master)
GROUP BY 1
