-- Directory staging rows: user accounts, falsy values cleared, lists joined, GUIDs decoded, cloud anchor added.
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
