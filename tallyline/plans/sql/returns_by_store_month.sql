-- Returned goods per store and month.
WITH cal AS (SELECT cal_dt, max(yr_mnth_num) AS yr_mnth_num FROM retail_calendar GROUP BY cal_dt)
SELECT store_key, c.yr_mnth_num, count(*) AS lines, count(*) FILTER (WHERE sales_qty < 0) AS return_lines,
       coalesce(sum(coalesce(sales_amt, 0)) FILTER (WHERE sales_qty < 0), 0) AS return_amount,
       (count(*) FILTER (WHERE sales_qty < 0))::DOUBLE / count(*) AS return_share
FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL
