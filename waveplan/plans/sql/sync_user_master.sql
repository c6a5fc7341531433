-- The next user master: matched users keep their ID, new users get IDs above the high-water mark in GUID order.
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
SELECT ID, ObjectGUID, ExpectedAzureADImmutableID, SourceOrganization, enabled, sAMAccountName, userPrincipalName, Mail, displayName, GivenName, SurName, DistinguishedName, employeeNumber, department, company, city, msExchMailboxGUID, msExchArchiveGUID, msExchRecipientTypeDetails, notes, proxyAddresses, LastLogonDate, whenCreated, whenChanged FROM nxt
