-- Provisioning states per licence and service plan of active users.
WITH l AS (
  SELECT ObjectId, unnest(Licenses) AS lic FROM cloud_users WHERE SoftDeletionTimestamp IS NULL
), s AS (
  SELECT ObjectId, lic.AccountSkuID AS sku, unnest(lic.ServiceStatus) AS st FROM l
)
SELECT sku AS AccountSkuID, st.ServicePlan.ServiceName AS ServiceName, st.ProvisioningStatus AS ProvisioningStatus,
       count(*) AS entries, count(DISTINCT ObjectId) AS users
FROM s GROUP BY ALL
