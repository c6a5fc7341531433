-- Licence assignments and holders per product.
WITH l AS (
  SELECT ObjectId, SoftDeletionTimestamp IS NULL AS active, unnest(Licenses).AccountSkuID AS sku FROM cloud_users
)
SELECT sku AS AccountSkuID, count(*) AS assignments,
       count(DISTINCT ObjectId) FILTER (WHERE active) AS active_users,
       count(DISTINCT ObjectId) FILTER (WHERE NOT active) AS deleted_users
FROM l WHERE sku IS NOT NULL GROUP BY sku
