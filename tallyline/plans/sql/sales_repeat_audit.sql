-- Sales rows repeated exactly.
SELECT *, count(*) AS copies FROM store_sales GROUP BY ALL HAVING count(*) > 1
