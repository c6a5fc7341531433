-- On-premises mailboxes with no cloud twin or several, by primary address.
WITH e AS (
  SELECT * FROM recipients
  WHERE lower(rtrim(SourceOrganization)) = 'emd' AND RecipientType ILIKE '%mailbox%'
    AND NOT (RecipientTypeDetails ILIKE 'remote%')
), ed AS (
  SELECT DISTINCT lower(Guid) AS Guid, PrimarySmtpAddress FROM e
), t AS (
  SELECT ed.Guid, ed.PrimarySmtpAddress,
         (SELECT count(DISTINCT lower(o.Guid)) FROM recipients o
           WHERE lower(rtrim(o.SourceOrganization)) = 'ol'
             AND lower(rtrim(o.PrimarySmtpAddress)) = lower(rtrim(ed.PrimarySmtpAddress))) AS twins
  FROM ed
)
SELECT Guid, PrimarySmtpAddress, twins, CASE WHEN twins = 0 THEN 'missing' ELSE 'ambiguous' END AS kind
FROM t WHERE twins <> 1
