-- Staged directory values that would break the user master's constraints, one row per value and rule.
WITH s AS (
  SELECT nullif(ObjectGUID, '') AS ObjectGUID, nullif(sAMAccountName, '') AS SamAccountName,
         nullif(userPrincipalName, '') AS userPrincipalName, nullif(cn, '') AS cn, nullif(displayName, '') AS displayName,
         nullif(GivenName, '') AS GivenName, nullif(SurName, '') AS SurName,
         nullif(DistinguishedName, '') AS DistinguishedName, nullif(CanonicalName, '') AS CanonicalName,
         nullif(Mail, '') AS Mail, nullif(mailNickname, '') AS mailNickname, nullif(employeeID, '') AS employeeID,
         nullif(employeeNumber, '') AS employeeNumber, CASE WHEN enabled THEN 'True' END AS enabled,
         nullif(department, '') AS department, nullif(company, '') AS company, nullif(city, '') AS city,
         nullif(c, '') AS c, nullif(co, '') AS co, nullif(physicalDeliveryOfficeName, '') AS physicalDeliveryOfficeName,
         nullif(targetAddress, '') AS targetAddress, nullif(altRecipient, '') AS altRecipient,
         nullif(forwardingAddress, '') AS forwardingAddress, nullif(deliverandRedirect, '') AS deliverandRedirect,
         nullif(msExchRecipientTypeDetails, '') AS msExchRecipientTypeDetails,
         nullif(msExchRemoteRecipientType, '') AS msExchRemoteRecipientType,
         nullif(msExchHideFromAddressLists, '') AS msExchHideFromAddressLists, nullif(homeMDB, '') AS homeMDB,
         nullif(legacyExchangeDN, '') AS legacyExchangeDN, nullif(notes, '') AS notes,
         nullif(extensionattribute1, '') AS extensionattribute1, nullif(extensionattribute5, '') AS extensionattribute5,
         whenCreated, whenChanged, LastLogonDate, AccountExpirationDate, msExchWhenMailboxCreated,
         CASE WHEN octet_length(mS_DS_ConsistencyGuid) = 16 THEN lower(substr(hex(mS_DS_ConsistencyGuid),7,2)||substr(hex(mS_DS_ConsistencyGuid),5,2)||substr(hex(mS_DS_ConsistencyGuid),3,2)||substr(hex(mS_DS_ConsistencyGuid),1,2)||'-'||substr(hex(mS_DS_ConsistencyGuid),11,2)||substr(hex(mS_DS_ConsistencyGuid),9,2)||'-'||substr(hex(mS_DS_ConsistencyGuid),15,2)||substr(hex(mS_DS_ConsistencyGuid),13,2)||'-'||substr(hex(mS_DS_ConsistencyGuid),17,4)||'-'||substr(hex(mS_DS_ConsistencyGuid),21,12)) END AS mS_DS_ConsistencyGuid,
         CASE WHEN octet_length(msExchMailboxGUID) = 16 THEN lower(substr(hex(msExchMailboxGUID),7,2)||substr(hex(msExchMailboxGUID),5,2)||substr(hex(msExchMailboxGUID),3,2)||substr(hex(msExchMailboxGUID),1,2)||'-'||substr(hex(msExchMailboxGUID),11,2)||substr(hex(msExchMailboxGUID),9,2)||'-'||substr(hex(msExchMailboxGUID),15,2)||substr(hex(msExchMailboxGUID),13,2)||'-'||substr(hex(msExchMailboxGUID),17,4)||'-'||substr(hex(msExchMailboxGUID),21,12)) END AS msExchMailboxGUID,
         CASE WHEN octet_length(msExchArchiveGUID) = 16 THEN lower(substr(hex(msExchArchiveGUID),7,2)||substr(hex(msExchArchiveGUID),5,2)||substr(hex(msExchArchiveGUID),3,2)||substr(hex(msExchArchiveGUID),1,2)||'-'||substr(hex(msExchArchiveGUID),11,2)||substr(hex(msExchArchiveGUID),9,2)||'-'||substr(hex(msExchArchiveGUID),15,2)||substr(hex(msExchArchiveGUID),13,2)||'-'||substr(hex(msExchArchiveGUID),17,4)||'-'||substr(hex(msExchArchiveGUID),21,12)) END AS msExchArchiveGUID,
         CASE WHEN len(proxyAddresses) > 0 THEN array_to_string(proxyAddresses, '|') END AS proxyAddresses,
         CASE WHEN len(memberof) > 0 THEN array_to_string(memberof, '|') END AS memberof,
         CASE WHEN len(msExchPoliciesExcluded) > 0 THEN array_to_string(msExchPoliciesExcluded, '|') END
           AS msExchPoliciesExcluded,
         CASE WHEN len(msexchextensioncustomattribute1) > 0 THEN array_to_string(msexchextensioncustomattribute1, '|') END
           AS msexchextensioncustomattribute1,
         to_base64(unhex(substr(replace(ObjectGUID,'-',''),7,2)||substr(replace(ObjectGUID,'-',''),5,2)||substr(replace(ObjectGUID,'-',''),3,2)||substr(replace(ObjectGUID,'-',''),1,2)||substr(replace(ObjectGUID,'-',''),11,2)||substr(replace(ObjectGUID,'-',''),9,2)
           ||substr(replace(ObjectGUID,'-',''),15,2)||substr(replace(ObjectGUID,'-',''),13,2)||substr(replace(ObjectGUID,'-',''),17,16))) AS ExpectedAzureADImmutableID,
         'ventrel' AS SourceOrganization
  FROM directory_users WHERE sAMAccountType = 805306368
)
  SELECT ObjectGUID, 'ObjectGUID' AS column_name, 'width' AS rule, CAST(ObjectGUID AS VARCHAR) AS value FROM s
  WHERE length(ObjectGUID) + length(regexp_replace(ObjectGUID, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 36
UNION ALL
  SELECT ObjectGUID, 'SamAccountName' AS column_name, 'width' AS rule, CAST(SamAccountName AS VARCHAR) AS value FROM s
  WHERE length(SamAccountName) + length(regexp_replace(SamAccountName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'userPrincipalName' AS column_name, 'width' AS rule, CAST(userPrincipalName AS VARCHAR) AS value FROM s
  WHERE length(userPrincipalName) + length(regexp_replace(userPrincipalName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 1024
UNION ALL
  SELECT ObjectGUID, 'cn' AS column_name, 'width' AS rule, CAST(cn AS VARCHAR) AS value FROM s
  WHERE length(cn) + length(regexp_replace(cn, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'displayName' AS column_name, 'width' AS rule, CAST(displayName AS VARCHAR) AS value FROM s
  WHERE length(displayName) + length(regexp_replace(displayName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'GivenName' AS column_name, 'width' AS rule, CAST(GivenName AS VARCHAR) AS value FROM s
  WHERE length(GivenName) + length(regexp_replace(GivenName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 64
UNION ALL
  SELECT ObjectGUID, 'SurName' AS column_name, 'width' AS rule, CAST(SurName AS VARCHAR) AS value FROM s
  WHERE length(SurName) + length(regexp_replace(SurName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 64
UNION ALL
  SELECT ObjectGUID, 'DistinguishedName' AS column_name, 'width' AS rule, CAST(DistinguishedName AS VARCHAR) AS value FROM s
  WHERE length(DistinguishedName) + length(regexp_replace(DistinguishedName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'CanonicalName' AS column_name, 'width' AS rule, CAST(CanonicalName AS VARCHAR) AS value FROM s
  WHERE length(CanonicalName) + length(regexp_replace(CanonicalName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'Mail' AS column_name, 'width' AS rule, CAST(Mail AS VARCHAR) AS value FROM s
  WHERE length(Mail) + length(regexp_replace(Mail, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'mailNickname' AS column_name, 'width' AS rule, CAST(mailNickname AS VARCHAR) AS value FROM s
  WHERE length(mailNickname) + length(regexp_replace(mailNickname, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 64
UNION ALL
  SELECT ObjectGUID, 'employeeID' AS column_name, 'width' AS rule, CAST(employeeID AS VARCHAR) AS value FROM s
  WHERE length(employeeID) + length(regexp_replace(employeeID, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 16
UNION ALL
  SELECT ObjectGUID, 'employeeNumber' AS column_name, 'width' AS rule, CAST(employeeNumber AS VARCHAR) AS value FROM s
  WHERE length(employeeNumber) + length(regexp_replace(employeeNumber, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 512
UNION ALL
  SELECT ObjectGUID, 'department' AS column_name, 'width' AS rule, CAST(department AS VARCHAR) AS value FROM s
  WHERE length(department) + length(regexp_replace(department, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 64
UNION ALL
  SELECT ObjectGUID, 'company' AS column_name, 'width' AS rule, CAST(company AS VARCHAR) AS value FROM s
  WHERE length(company) + length(regexp_replace(company, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 64
UNION ALL
  SELECT ObjectGUID, 'city' AS column_name, 'width' AS rule, CAST(city AS VARCHAR) AS value FROM s
  WHERE length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 64
UNION ALL
  SELECT ObjectGUID, 'c' AS column_name, 'width' AS rule, CAST(c AS VARCHAR) AS value FROM s
  WHERE length(c) + length(regexp_replace(c, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 2
UNION ALL
  SELECT ObjectGUID, 'co' AS column_name, 'width' AS rule, CAST(co AS VARCHAR) AS value FROM s
  WHERE length(co) + length(regexp_replace(co, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'physicalDeliveryOfficeName' AS column_name, 'width' AS rule, CAST(physicalDeliveryOfficeName AS VARCHAR) AS value FROM s
  WHERE length(physicalDeliveryOfficeName) + length(regexp_replace(physicalDeliveryOfficeName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'targetAddress' AS column_name, 'width' AS rule, CAST(targetAddress AS VARCHAR) AS value FROM s
  WHERE length(targetAddress) + length(regexp_replace(targetAddress, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 2048
UNION ALL
  SELECT ObjectGUID, 'altRecipient' AS column_name, 'width' AS rule, CAST(altRecipient AS VARCHAR) AS value FROM s
  WHERE length(altRecipient) + length(regexp_replace(altRecipient, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'forwardingAddress' AS column_name, 'width' AS rule, CAST(forwardingAddress AS VARCHAR) AS value FROM s
  WHERE length(forwardingAddress) + length(regexp_replace(forwardingAddress, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'deliverandRedirect' AS column_name, 'width' AS rule, CAST(deliverandRedirect AS VARCHAR) AS value FROM s
  WHERE length(deliverandRedirect) + length(regexp_replace(deliverandRedirect, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 5
UNION ALL
  SELECT ObjectGUID, 'msExchRecipientTypeDetails' AS column_name, 'width' AS rule, CAST(msExchRecipientTypeDetails AS VARCHAR) AS value FROM s
  WHERE length(msExchRecipientTypeDetails) + length(regexp_replace(msExchRecipientTypeDetails, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'msExchRemoteRecipientType' AS column_name, 'width' AS rule, CAST(msExchRemoteRecipientType AS VARCHAR) AS value FROM s
  WHERE length(msExchRemoteRecipientType) + length(regexp_replace(msExchRemoteRecipientType, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'msExchHideFromAddressLists' AS column_name, 'width' AS rule, CAST(msExchHideFromAddressLists AS VARCHAR) AS value FROM s
  WHERE length(msExchHideFromAddressLists) + length(regexp_replace(msExchHideFromAddressLists, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'homeMDB' AS column_name, 'width' AS rule, CAST(homeMDB AS VARCHAR) AS value FROM s
  WHERE length(homeMDB) + length(regexp_replace(homeMDB, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'legacyExchangeDN' AS column_name, 'width' AS rule, CAST(legacyExchangeDN AS VARCHAR) AS value FROM s
  WHERE length(legacyExchangeDN) + length(regexp_replace(legacyExchangeDN, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'extensionattribute1' AS column_name, 'width' AS rule, CAST(extensionattribute1 AS VARCHAR) AS value FROM s
  WHERE length(extensionattribute1) + length(regexp_replace(extensionattribute1, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 1024
UNION ALL
  SELECT ObjectGUID, 'extensionattribute5' AS column_name, 'width' AS rule, CAST(extensionattribute5 AS VARCHAR) AS value FROM s
  WHERE length(extensionattribute5) + length(regexp_replace(extensionattribute5, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 1024
UNION ALL
  SELECT ObjectGUID, 'mS_DS_ConsistencyGuid' AS column_name, 'width' AS rule, CAST(mS_DS_ConsistencyGuid AS VARCHAR) AS value FROM s
  WHERE length(mS_DS_ConsistencyGuid) + length(regexp_replace(mS_DS_ConsistencyGuid, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 36
UNION ALL
  SELECT ObjectGUID, 'msExchMailboxGUID' AS column_name, 'width' AS rule, CAST(msExchMailboxGUID AS VARCHAR) AS value FROM s
  WHERE length(msExchMailboxGUID) + length(regexp_replace(msExchMailboxGUID, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 36
UNION ALL
  SELECT ObjectGUID, 'msExchArchiveGUID' AS column_name, 'width' AS rule, CAST(msExchArchiveGUID AS VARCHAR) AS value FROM s
  WHERE length(msExchArchiveGUID) + length(regexp_replace(msExchArchiveGUID, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 36
UNION ALL
  SELECT ObjectGUID, 'msExchPoliciesExcluded' AS column_name, 'width' AS rule, CAST(msExchPoliciesExcluded AS VARCHAR) AS value FROM s
  WHERE length(msExchPoliciesExcluded) + length(regexp_replace(msExchPoliciesExcluded, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 256
UNION ALL
  SELECT ObjectGUID, 'ExpectedAzureADImmutableID' AS column_name, 'width' AS rule, CAST(ExpectedAzureADImmutableID AS VARCHAR) AS value FROM s
  WHERE length(ExpectedAzureADImmutableID) + length(regexp_replace(ExpectedAzureADImmutableID, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 24
UNION ALL
  SELECT ObjectGUID, 'SourceOrganization' AS column_name, 'width' AS rule, CAST(SourceOrganization AS VARCHAR) AS value FROM s
  WHERE length(SourceOrganization) + length(regexp_replace(SourceOrganization, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 10
UNION ALL
  SELECT ObjectGUID, 'ObjectGUID', 'not_null', NULL FROM s WHERE ObjectGUID IS NULL
UNION ALL
  SELECT ObjectGUID, 'SourceOrganization', 'not_null', NULL FROM s WHERE SourceOrganization IS NULL
UNION ALL
  SELECT ObjectGUID, 'enabled', 'cast', enabled FROM s
  WHERE enabled IS NOT NULL AND lower(enabled) NOT IN ('true', 'false') AND NOT regexp_full_match(enabled, '[+-]?[0-9]+')
