-- Recipients per move batch and status in each organisation.
SELECT SourceOrganization, MailboxMoveBatchName, MailboxMoveStatus, count(*) AS recipients,
       count(DISTINCT lower(Guid)) AS distinct_recipients
FROM recipients WHERE trim(MailboxMoveBatchName) <> '' GROUP BY ALL
