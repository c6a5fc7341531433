-- Grant rows delivered more than once.
SELECT *, count(*) AS copies FROM grants GROUP BY ALL HAVING count(*) > 1
