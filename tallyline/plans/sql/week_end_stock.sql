-- Closing stock per ISO week, store and product.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
days AS (
    SELECT c.yr_wk_num, k.store_key, k.prod_key, k.cal_dt,
           max(inventory_on_hand_qty) AS on_hand, max(inventory_on_order_qty) AS on_order,
           max(out_of_stock_flg) AS flag
    FROM stock_levels k JOIN cal c ON c.cal_dt = k.cal_dt GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY yr_wk_num, store_key, prod_key ORDER BY cal_dt DESC) AS rn,
           count(*) OVER (PARTITION BY yr_wk_num, store_key, prod_key) AS stock_days,
           count(*) FILTER (WHERE flag = 1) OVER (PARTITION BY yr_wk_num, store_key, prod_key) AS out_of_stock_days
    FROM days
)
SELECT yr_wk_num, store_key, prod_key, cal_dt AS last_stock_date, on_hand, on_order,
       flag AS out_of_stock_flg, stock_days, out_of_stock_days
FROM ranked WHERE rn = 1
