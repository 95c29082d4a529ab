-- Weekly sales per store region and store type.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
st AS (SELECT store_key, max(region) AS region, max(store_type_cd) AS store_type_cd
       FROM stores WHERE store_key IS NOT NULL GROUP BY store_key)
SELECT c.yr_wk_num, t.region, t.store_type_cd,
       sum(coalesce(sales_qty, 0)) AS qty, sum(coalesce(sales_amt, 0)) AS amount,
       sum(coalesce(sales_cost, 0)) AS cost, count(DISTINCT s.store_key) AS stores
FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
LEFT JOIN st t ON t.store_key = s.store_key
WHERE s.store_key IS NOT NULL AND s.prod_key IS NOT NULL
GROUP BY ALL
