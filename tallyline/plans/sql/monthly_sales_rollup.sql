-- Monthly sales with subtotals by region and category down to a grand total.
WITH cal AS (SELECT cal_dt, max(yr_mnth_num) AS yr_mnth_num FROM retail_calendar GROUP BY cal_dt),
st AS (SELECT store_key, max(region) AS region FROM stores WHERE store_key IS NOT NULL GROUP BY store_key),
prod AS (SELECT prod_key, max(category_name) AS category_name FROM products WHERE prod_key IS NOT NULL GROUP BY prod_key),
lines AS (
    SELECT c.yr_mnth_num, t.region, p.category_name, coalesce(sales_qty, 0) AS qty, coalesce(sales_amt, 0) AS amount
    FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
    LEFT JOIN st t ON t.store_key = s.store_key LEFT JOIN prod p ON p.prod_key = s.prod_key
    WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
)
SELECT 3 - (grouping(yr_mnth_num) + grouping(region) + grouping(category_name)) AS level,
       yr_mnth_num, region, category_name, sum(qty) AS qty, sum(amount) AS amount, count(*) AS lines
FROM lines GROUP BY ROLLUP (yr_mnth_num, region, category_name)
