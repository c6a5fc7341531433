-- User accounts per organisational unit path; escaped commas stay inside their part.
WITH a AS (
  SELECT *, coalesce(lower(replace(array_to_string(
             list_filter(string_split(replace(DistinguishedName, '\,', chr(1)), ','), lambda x: lower(x) LIKE 'ou=%'),
             ','), chr(1), '\,')), '') AS ou_path
  FROM directory_users WHERE sAMAccountType = 805306368
)
SELECT ou_path, count(*) AS users, count(*) FILTER (WHERE enabled) AS enabled_users,
       count(msExchMailboxGUID) AS mailbox_users
FROM a GROUP BY ou_path
