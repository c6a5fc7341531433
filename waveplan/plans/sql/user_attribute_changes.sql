-- Master values the sync would really change, one row per user and column, as text.
WITH s AS (
  SELECT d.ObjectGUID,
         to_base64(unhex(substr(replace(d.ObjectGUID,'-',''),7,2)||substr(replace(d.ObjectGUID,'-',''),5,2)||substr(replace(d.ObjectGUID,'-',''),3,2)||substr(replace(d.ObjectGUID,'-',''),1,2)||substr(replace(d.ObjectGUID,'-',''),11,2)
           ||substr(replace(d.ObjectGUID,'-',''),9,2)||substr(replace(d.ObjectGUID,'-',''),15,2)||substr(replace(d.ObjectGUID,'-',''),13,2)||substr(replace(d.ObjectGUID,'-',''),17,16))) AS ExpectedAzureADImmutableID,
         'ventrel' AS SourceOrganization, CASE WHEN d.enabled THEN true END AS enabled,
         nullif(d.sAMAccountName, '') AS sAMAccountName, nullif(d.userPrincipalName, '') AS userPrincipalName,
         nullif(d.Mail, '') AS Mail, nullif(d.displayName, '') AS displayName, nullif(d.GivenName, '') AS GivenName,
         nullif(d.SurName, '') AS SurName, nullif(d.DistinguishedName, '') AS DistinguishedName,
         nullif(d.employeeNumber, '') AS employeeNumber, nullif(d.department, '') AS department,
         nullif(d.company, '') AS company, nullif(d.city, '') AS city,
         CASE WHEN octet_length(d.msExchMailboxGUID) = 16 THEN lower(substr(hex(d.msExchMailboxGUID),7,2)||substr(hex(d.msExchMailboxGUID),5,2)||substr(hex(d.msExchMailboxGUID),3,2)||substr(hex(d.msExchMailboxGUID),1,2)||'-'||substr(hex(d.msExchMailboxGUID),11,2)||substr(hex(d.msExchMailboxGUID),9,2)||'-'||substr(hex(d.msExchMailboxGUID),15,2)||substr(hex(d.msExchMailboxGUID),13,2)||'-'||substr(hex(d.msExchMailboxGUID),17,4)||'-'||substr(hex(d.msExchMailboxGUID),21,12)) END AS msExchMailboxGUID, CASE WHEN octet_length(d.msExchArchiveGUID) = 16 THEN lower(substr(hex(d.msExchArchiveGUID),7,2)||substr(hex(d.msExchArchiveGUID),5,2)||substr(hex(d.msExchArchiveGUID),3,2)||substr(hex(d.msExchArchiveGUID),1,2)||'-'||substr(hex(d.msExchArchiveGUID),11,2)||substr(hex(d.msExchArchiveGUID),9,2)||'-'||substr(hex(d.msExchArchiveGUID),15,2)||substr(hex(d.msExchArchiveGUID),13,2)||'-'||substr(hex(d.msExchArchiveGUID),17,4)||'-'||substr(hex(d.msExchArchiveGUID),21,12)) END AS msExchArchiveGUID,
         nullif(d.msExchRecipientTypeDetails, '') AS msExchRecipientTypeDetails, nullif(d.notes, '') AS notes,
         CASE WHEN len(d.proxyAddresses) > 0 THEN array_to_string(d.proxyAddresses, '|') END AS proxyAddresses,
         d.LastLogonDate, d.whenCreated, d.whenChanged
  FROM directory_users d WHERE d.sAMAccountType = 805306368
), hw AS (SELECT coalesce(max(ID), 0) AS h FROM user_master),
fresh AS (
  SELECT g, (SELECT h FROM hw) + row_number() OVER (ORDER BY g) AS ID FROM (
    SELECT DISTINCT lower(ObjectGUID) AS g FROM s
    WHERE lower(rtrim(ObjectGUID)) NOT IN (SELECT lower(rtrim(ObjectGUID)) FROM user_master))
), nxt AS (
  SELECT coalesce(m.ID, f.ID) AS ID, s.*
  FROM s LEFT JOIN user_master m ON lower(rtrim(m.ObjectGUID)) = lower(rtrim(s.ObjectGUID))
  LEFT JOIN fresh f ON lower(rtrim(f.g)) = lower(rtrim(s.ObjectGUID))
)
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'ExpectedAzureADImmutableID' AS column_name, CAST(o.ExpectedAzureADImmutableID AS VARCHAR) AS old_value,
       CAST(n.ExpectedAzureADImmutableID AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.ExpectedAzureADImmutableID AS VARCHAR) IS DISTINCT FROM CAST(n.ExpectedAzureADImmutableID AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'SourceOrganization' AS column_name, CAST(o.SourceOrganization AS VARCHAR) AS old_value,
       CAST(n.SourceOrganization AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.SourceOrganization AS VARCHAR) IS DISTINCT FROM CAST(n.SourceOrganization AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'enabled' AS column_name, CAST(o.enabled AS VARCHAR) AS old_value,
       CAST(n.enabled AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.enabled AS VARCHAR) IS DISTINCT FROM CAST(n.enabled AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'sAMAccountName' AS column_name, CAST(o.sAMAccountName AS VARCHAR) AS old_value,
       CAST(n.sAMAccountName AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.sAMAccountName AS VARCHAR) IS DISTINCT FROM CAST(n.sAMAccountName AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'userPrincipalName' AS column_name, CAST(o.userPrincipalName AS VARCHAR) AS old_value,
       CAST(n.userPrincipalName AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.userPrincipalName AS VARCHAR) IS DISTINCT FROM CAST(n.userPrincipalName AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'Mail' AS column_name, CAST(o.Mail AS VARCHAR) AS old_value,
       CAST(n.Mail AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.Mail AS VARCHAR) IS DISTINCT FROM CAST(n.Mail AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'displayName' AS column_name, CAST(o.displayName AS VARCHAR) AS old_value,
       CAST(n.displayName AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.displayName AS VARCHAR) IS DISTINCT FROM CAST(n.displayName AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'GivenName' AS column_name, CAST(o.GivenName AS VARCHAR) AS old_value,
       CAST(n.GivenName AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.GivenName AS VARCHAR) IS DISTINCT FROM CAST(n.GivenName AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'SurName' AS column_name, CAST(o.SurName AS VARCHAR) AS old_value,
       CAST(n.SurName AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.SurName AS VARCHAR) IS DISTINCT FROM CAST(n.SurName AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'DistinguishedName' AS column_name, CAST(o.DistinguishedName AS VARCHAR) AS old_value,
       CAST(n.DistinguishedName AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.DistinguishedName AS VARCHAR) IS DISTINCT FROM CAST(n.DistinguishedName AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'employeeNumber' AS column_name, CAST(o.employeeNumber AS VARCHAR) AS old_value,
       CAST(n.employeeNumber AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.employeeNumber AS VARCHAR) IS DISTINCT FROM CAST(n.employeeNumber AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'department' AS column_name, CAST(o.department AS VARCHAR) AS old_value,
       CAST(n.department AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.department AS VARCHAR) IS DISTINCT FROM CAST(n.department AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'company' AS column_name, CAST(o.company AS VARCHAR) AS old_value,
       CAST(n.company AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.company AS VARCHAR) IS DISTINCT FROM CAST(n.company AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'city' AS column_name, CAST(o.city AS VARCHAR) AS old_value,
       CAST(n.city AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.city AS VARCHAR) IS DISTINCT FROM CAST(n.city AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'msExchMailboxGUID' AS column_name, CAST(o.msExchMailboxGUID AS VARCHAR) AS old_value,
       CAST(n.msExchMailboxGUID AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.msExchMailboxGUID AS VARCHAR) IS DISTINCT FROM CAST(n.msExchMailboxGUID AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'msExchArchiveGUID' AS column_name, CAST(o.msExchArchiveGUID AS VARCHAR) AS old_value,
       CAST(n.msExchArchiveGUID AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.msExchArchiveGUID AS VARCHAR) IS DISTINCT FROM CAST(n.msExchArchiveGUID AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'msExchRecipientTypeDetails' AS column_name, CAST(o.msExchRecipientTypeDetails AS VARCHAR) AS old_value,
       CAST(n.msExchRecipientTypeDetails AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.msExchRecipientTypeDetails AS VARCHAR) IS DISTINCT FROM CAST(n.msExchRecipientTypeDetails AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'notes' AS column_name, CAST(o.notes AS VARCHAR) AS old_value,
       CAST(n.notes AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.notes AS VARCHAR) IS DISTINCT FROM CAST(n.notes AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'proxyAddresses' AS column_name, CAST(o.proxyAddresses AS VARCHAR) AS old_value,
       CAST(n.proxyAddresses AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.proxyAddresses AS VARCHAR) IS DISTINCT FROM CAST(n.proxyAddresses AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'LastLogonDate' AS column_name, CAST(o.LastLogonDate AS VARCHAR) AS old_value,
       CAST(n.LastLogonDate AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.LastLogonDate AS VARCHAR) IS DISTINCT FROM CAST(n.LastLogonDate AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'whenCreated' AS column_name, CAST(o.whenCreated AS VARCHAR) AS old_value,
       CAST(n.whenCreated AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.whenCreated AS VARCHAR) IS DISTINCT FROM CAST(n.whenCreated AS VARCHAR)
UNION ALL
SELECT lower(n.ObjectGUID) AS ObjectGUID, 'whenChanged' AS column_name, CAST(o.whenChanged AS VARCHAR) AS old_value,
       CAST(n.whenChanged AS VARCHAR) AS new_value
FROM user_master o JOIN nxt n ON lower(rtrim(o.ObjectGUID)) = lower(rtrim(n.ObjectGUID))
WHERE CAST(o.whenChanged AS VARCHAR) IS DISTINCT FROM CAST(n.whenChanged AS VARCHAR)
