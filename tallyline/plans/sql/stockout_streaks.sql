-- Runs of consecutive out-of-stock days per store and product.
WITH d AS (
    SELECT store_key, prod_key, cal_dt FROM stock_levels GROUP BY ALL HAVING max(out_of_stock_flg) = 1
), g AS (
    SELECT *, cal_dt - (row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt))::INTEGER AS island FROM d
)
SELECT store_key, prod_key, min(cal_dt) AS start_date, max(cal_dt) AS end_date, count(*)::INTEGER AS days
FROM g GROUP BY store_key, prod_key, island
