-- Daily sales totals per store and product; nulls in sums count 0.
SELECT store_key, prod_key, trans_dt AS sales_date, count(*) AS lines,
       sum(coalesce(sales_qty, 0)) AS qty, sum(coalesce(sales_amt, 0)) AS amount,
       sum(coalesce(sales_cost, 0)) AS cost
FROM store_sales
WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
GROUP BY ALL
