-- Cloud user staging rows with licences flattened and the initial domain as organisation.
SELECT nullif(ObjectId, '') AS ObjectId, nullif(UserPrincipalName, '') AS UserPrincipalName,
       nullif(ImmutableId, '') AS ImmutableId, nullif(DisplayName, '') AS DisplayName,
       nullif(FirstName, '') AS FirstName, nullif(LastName, '') AS LastName, nullif(Department, '') AS Department,
       nullif(City, '') AS City, nullif(UsageLocation, '') AS UsageLocation, nullif(UserType, '') AS UserType,
       CASE WHEN IsLicensed THEN 'True' END AS IsLicensed, CASE WHEN BlockCredential THEN 'True' END AS BlockCredential,
       nullif(ValidationStatus, '') AS ValidationStatus, WhenCreated, LastDirSyncTime, SoftDeletionTimestamp,
       CASE WHEN len(ProxyAddresses) > 0 THEN array_to_string(ProxyAddresses, '|') END AS ProxyAddresses,
       CASE WHEN len(AlternateEmailAddresses) > 0 THEN array_to_string(AlternateEmailAddresses, '|') END
         AS AlternateEmailAddresses,
       CASE WHEN len(AlternateMobilePhones) > 0 THEN array_to_string(AlternateMobilePhones, '|') END
         AS AlternateMobilePhones,
       nullif(array_to_string(list_transform(Licenses, lambda l: l.AccountSkuID), '|'), '') AS Licenses,
       nullif(array_to_string(flatten(list_transform(Licenses, lambda l: coalesce(list_transform(l.ServiceStatus,
         lambda s: coalesce(s.ServicePlan.ServiceName, '') || '=' || coalesce(s.ProvisioningStatus, '')), []))), '|'), '')
         AS ServiceStatus,
       (SELECT Name FROM tenant_domains WHERE IsInitial) AS SourceOrganization
FROM cloud_users
