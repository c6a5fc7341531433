-- Send-on-behalf delegates recorded on only one side: the mailbox or the permission feed.
WITH mbx AS (
  SELECT * FROM mailboxes WHERE lower(rtrim(SourceOrganization)) = 'emd'
), m AS (
  SELECT DISTINCT lower(trim(Guid)) AS mailbox_guid, lower(trim(n)) AS name
  FROM (SELECT Guid, unnest(GrantSendOnBehalfTo) AS n FROM mbx) WHERE n IS NOT NULL
), f AS (
  SELECT DISTINCT lower(trim(g.TargetObjectGUID)) AS mailbox_guid, lower(trim(r.Name)) AS name
  FROM grants g JOIN recipients r ON lower(trim(r.Guid)) = lower(trim(g.TrusteeObjectGUID))
  WHERE lower(rtrim(g.PermissionType)) = 'sendonbehalf' AND lower(rtrim(r.SourceOrganization)) = 'emd'
    AND r.Name IS NOT NULL
    AND lower(trim(g.TargetObjectGUID)) IN (SELECT lower(trim(Guid)) FROM mbx)
)
SELECT mailbox_guid, name, 'mailbox_only' AS side FROM (SELECT * FROM m EXCEPT SELECT * FROM f)
UNION ALL
SELECT mailbox_guid, name, 'feed_only' AS side FROM (SELECT * FROM f EXCEPT SELECT * FROM m)
