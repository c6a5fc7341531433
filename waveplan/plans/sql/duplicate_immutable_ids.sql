-- Anchors held by two or more cloud users.
SELECT ImmutableId, count(*) FILTER (WHERE SoftDeletionTimestamp IS NULL) AS active_count,
       count(*) FILTER (WHERE SoftDeletionTimestamp IS NOT NULL) AS deleted_count,
       list_sort(list(ObjectId)) AS object_ids
FROM cloud_users WHERE ImmutableId IS NOT NULL AND ImmutableId <> ''
GROUP BY ImmutableId HAVING count(*) >= 2
