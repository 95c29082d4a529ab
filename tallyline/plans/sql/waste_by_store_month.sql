-- Wasted stock per store and month.
WITH cal AS (SELECT cal_dt, max(yr_mnth_num) AS yr_mnth_num FROM retail_calendar GROUP BY cal_dt),
d AS (SELECT store_key, prod_key, cal_dt, max(waste_qty) AS waste FROM stock_levels GROUP BY ALL)
SELECT store_key, c.yr_mnth_num, count(*) AS stock_days, sum(coalesce(waste, 0)) AS waste_qty,
       count(*) FILTER (WHERE waste > 0) AS waste_days, count(*) FILTER (WHERE waste IS NULL) AS unknown_days
FROM d JOIN cal c ON c.cal_dt = d.cal_dt GROUP BY ALL
