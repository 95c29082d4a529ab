-- Median and 95th-percentile line amount per product category, as amounts of that category.
WITH cal AS (SELECT DISTINCT cal_dt FROM retail_calendar),
prod AS (SELECT prod_key, max(category_key) AS category_key FROM products WHERE prod_key IS NOT NULL GROUP BY prod_key)
SELECT p.category_key, count(*) AS lines,
       quantile_disc(s.sales_amt, 0.5) AS amount_p50, quantile_disc(s.sales_amt, 0.95) AS amount_p95
FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
LEFT JOIN prod p ON p.prod_key = s.prod_key
WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
GROUP BY p.category_key
