-- User accounts whose sign-in name and mail address disagree.
WITH a AS (
  SELECT ObjectGUID, userPrincipalName, Mail, nullif(lower(trim(userPrincipalName)), '') AS u,
         nullif(lower(trim(Mail)), '') AS m
  FROM directory_users WHERE sAMAccountType = 805306368
)
SELECT ObjectGUID, userPrincipalName, Mail,
       CASE WHEN u IS NULL THEN 'no_upn' WHEN m IS NULL THEN 'no_mail' ELSE 'differs' END AS kind
FROM a WHERE (u IS NULL) <> (m IS NULL) OR u <> m
