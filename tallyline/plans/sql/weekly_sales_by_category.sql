-- Weekly sales per product category.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
prod AS (SELECT prod_key, max(category_key) AS category_key, max(category_name) AS category_name
         FROM products WHERE prod_key IS NOT NULL GROUP BY prod_key)
SELECT c.yr_wk_num, p.category_key, max(p.category_name) AS category_name,
       sum(coalesce(sales_qty, 0)) AS qty, sum(coalesce(sales_amt, 0)) AS amount,
       sum(coalesce(sales_cost, 0)) AS cost,
       count(DISTINCT s.prod_key) AS products, count(DISTINCT s.store_key) AS stores
FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
LEFT JOIN prod p ON p.prod_key = s.prod_key
WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
GROUP BY ALL
