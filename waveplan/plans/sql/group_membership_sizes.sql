-- Members of every group named in user accounts' memberships.
WITH m AS (
  SELECT DISTINCT lower(trim(g)) AS group_dn, ObjectGUID, enabled
  FROM (SELECT ObjectGUID, enabled, unnest(memberof) AS g FROM directory_users WHERE sAMAccountType = 805306368)
  WHERE g IS NOT NULL
)
SELECT group_dn, count(DISTINCT ObjectGUID) AS members,
       count(DISTINCT ObjectGUID) FILTER (WHERE enabled) AS enabled_members,
       group_dn IN (SELECT lower(trim(DistinguishedName)) FROM recipients WHERE DistinguishedName IS NOT NULL)
         AS mail_enabled
FROM m GROUP BY group_dn
