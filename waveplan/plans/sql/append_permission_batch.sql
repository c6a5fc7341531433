-- A first batch appended to an empty permission table: exactly the feed rows.
SELECT * FROM grants
