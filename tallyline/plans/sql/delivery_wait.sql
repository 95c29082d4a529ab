-- Waits for the next delivery of out-of-stock items, per store.
WITH r AS (SELECT DISTINCT * FROM stock_levels WHERE out_of_stock_flg = 1 AND next_delivery_dt IS NOT NULL)
SELECT store_key, count(*) AS stockout_rows, avg(next_delivery_dt - cal_dt)::DOUBLE AS avg_wait_days,
       max(next_delivery_dt - cal_dt)::INTEGER AS max_wait_days,
       count(*) FILTER (WHERE next_delivery_dt - cal_dt < 0) AS overdue_rows
FROM r GROUP BY store_key
