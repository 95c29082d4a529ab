-- Basket size and value per store and month.
WITH cal AS (SELECT cal_dt, max(yr_mnth_num) AS yr_mnth_num FROM retail_calendar GROUP BY cal_dt)
SELECT store_key, c.yr_mnth_num, count(DISTINCT trans_id) AS baskets, count(*) AS lines,
       count(*)::DOUBLE / count(DISTINCT trans_id) AS avg_lines,
       sum(coalesce(sales_amt, 0))::DOUBLE / count(DISTINCT trans_id) AS avg_basket_amount
FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL
