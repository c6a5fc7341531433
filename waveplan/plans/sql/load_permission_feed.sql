-- The permission feed as loaded: every row and column unchanged.
SELECT * FROM grants
