-- Longest value of every column of the raw directory export, in UTF-16 code units for text.
SELECT 'ObjectGUID' AS column_name, CAST(coalesce(max(coalesce(length(ObjectGUID) + length(regexp_replace(ObjectGUID, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'sAMAccountType' AS column_name, CAST(coalesce(max(coalesce(length(CAST(sAMAccountType AS VARCHAR)), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'sAMAccountName' AS column_name, CAST(coalesce(max(coalesce(length(sAMAccountName) + length(regexp_replace(sAMAccountName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'userPrincipalName' AS column_name, CAST(coalesce(max(coalesce(length(userPrincipalName) + length(regexp_replace(userPrincipalName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'cn' AS column_name, CAST(coalesce(max(coalesce(length(cn) + length(regexp_replace(cn, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'displayName' AS column_name, CAST(coalesce(max(coalesce(length(displayName) + length(regexp_replace(displayName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'GivenName' AS column_name, CAST(coalesce(max(coalesce(length(GivenName) + length(regexp_replace(GivenName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'SurName' AS column_name, CAST(coalesce(max(coalesce(length(SurName) + length(regexp_replace(SurName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'DistinguishedName' AS column_name, CAST(coalesce(max(coalesce(length(DistinguishedName) + length(regexp_replace(DistinguishedName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'CanonicalName' AS column_name, CAST(coalesce(max(coalesce(length(CanonicalName) + length(regexp_replace(CanonicalName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'Mail' AS column_name, CAST(coalesce(max(coalesce(length(Mail) + length(regexp_replace(Mail, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'mailNickname' AS column_name, CAST(coalesce(max(coalesce(length(mailNickname) + length(regexp_replace(mailNickname, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'employeeID' AS column_name, CAST(coalesce(max(coalesce(length(employeeID) + length(regexp_replace(employeeID, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'employeeNumber' AS column_name, CAST(coalesce(max(coalesce(length(employeeNumber) + length(regexp_replace(employeeNumber, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'enabled' AS column_name, CAST(coalesce(max(coalesce(CASE WHEN enabled THEN 4 WHEN NOT enabled THEN 5 END, 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'department' AS column_name, CAST(coalesce(max(coalesce(length(department) + length(regexp_replace(department, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'company' AS column_name, CAST(coalesce(max(coalesce(length(company) + length(regexp_replace(company, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'city' AS column_name, CAST(coalesce(max(coalesce(length(city) + length(regexp_replace(city, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'c' AS column_name, CAST(coalesce(max(coalesce(length(c) + length(regexp_replace(c, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'co' AS column_name, CAST(coalesce(max(coalesce(length(co) + length(regexp_replace(co, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'physicalDeliveryOfficeName' AS column_name, CAST(coalesce(max(coalesce(length(physicalDeliveryOfficeName) + length(regexp_replace(physicalDeliveryOfficeName, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'targetAddress' AS column_name, CAST(coalesce(max(coalesce(length(targetAddress) + length(regexp_replace(targetAddress, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'altRecipient' AS column_name, CAST(coalesce(max(coalesce(length(altRecipient) + length(regexp_replace(altRecipient, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'forwardingAddress' AS column_name, CAST(coalesce(max(coalesce(length(forwardingAddress) + length(regexp_replace(forwardingAddress, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'deliverandRedirect' AS column_name, CAST(coalesce(max(coalesce(length(deliverandRedirect) + length(regexp_replace(deliverandRedirect, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchRecipientTypeDetails' AS column_name, CAST(coalesce(max(coalesce(length(msExchRecipientTypeDetails) + length(regexp_replace(msExchRecipientTypeDetails, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchRemoteRecipientType' AS column_name, CAST(coalesce(max(coalesce(length(msExchRemoteRecipientType) + length(regexp_replace(msExchRemoteRecipientType, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchHideFromAddressLists' AS column_name, CAST(coalesce(max(coalesce(length(msExchHideFromAddressLists) + length(regexp_replace(msExchHideFromAddressLists, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'homeMDB' AS column_name, CAST(coalesce(max(coalesce(length(homeMDB) + length(regexp_replace(homeMDB, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'legacyExchangeDN' AS column_name, CAST(coalesce(max(coalesce(length(legacyExchangeDN) + length(regexp_replace(legacyExchangeDN, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'notes' AS column_name, CAST(coalesce(max(coalesce(length(notes) + length(regexp_replace(notes, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'extensionattribute1' AS column_name, CAST(coalesce(max(coalesce(length(extensionattribute1) + length(regexp_replace(extensionattribute1, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'extensionattribute5' AS column_name, CAST(coalesce(max(coalesce(length(extensionattribute5) + length(regexp_replace(extensionattribute5, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'whenCreated' AS column_name, CAST(coalesce(max(coalesce(length(strftime(whenCreated, '%Y-%m-%d %H:%M:%S')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'whenChanged' AS column_name, CAST(coalesce(max(coalesce(length(strftime(whenChanged, '%Y-%m-%d %H:%M:%S')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'LastLogonDate' AS column_name, CAST(coalesce(max(coalesce(length(strftime(LastLogonDate, '%Y-%m-%d %H:%M:%S')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'AccountExpirationDate' AS column_name, CAST(coalesce(max(coalesce(length(strftime(AccountExpirationDate, '%Y-%m-%d %H:%M:%S')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchWhenMailboxCreated' AS column_name, CAST(coalesce(max(coalesce(length(strftime(msExchWhenMailboxCreated, '%Y-%m-%d %H:%M:%S')), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'mS_DS_ConsistencyGuid' AS column_name, CAST(coalesce(max(coalesce(octet_length(mS_DS_ConsistencyGuid), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchMailboxGUID' AS column_name, CAST(coalesce(max(coalesce(octet_length(msExchMailboxGUID), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchArchiveGUID' AS column_name, CAST(coalesce(max(coalesce(octet_length(msExchArchiveGUID), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'proxyAddresses' AS column_name, CAST(coalesce(max(coalesce(list_sum(list_transform(proxyAddresses, lambda x: coalesce(length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0))), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'memberof' AS column_name, CAST(coalesce(max(coalesce(list_sum(list_transform(memberof, lambda x: coalesce(length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0))), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msExchPoliciesExcluded' AS column_name, CAST(coalesce(max(coalesce(list_sum(list_transform(msExchPoliciesExcluded, lambda x: coalesce(length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0))), 0)), 0) AS BIGINT) AS max_length FROM directory_users
UNION ALL
SELECT 'msexchextensioncustomattribute1' AS column_name, CAST(coalesce(max(coalesce(list_sum(list_transform(msexchextensioncustomattribute1, lambda x: coalesce(length(x) + length(regexp_replace(x, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0))), 0)), 0) AS BIGINT) AS max_length FROM directory_users
ORDER BY column_name
