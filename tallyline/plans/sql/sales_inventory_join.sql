-- Sales lines with the day's reduced stock row and ISO week, flagged for low and no stock.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
stock AS (
    SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand,
           max(inventory_on_order_qty) AS on_order, max(out_of_stock_flg) AS out_of_stock_flg
    FROM stock_levels GROUP BY ALL
)
SELECT s.trans_id, s.store_key, s.prod_key, s.trans_dt, s.sales_qty, s.sales_amt, s.sales_cost,
       k.on_hand, k.on_order, k.out_of_stock_flg, c.yr_wk_num,
       k.on_hand < s.sales_qty AS low_stock,
       coalesce(k.out_of_stock_flg = 1, false) AS out_of_stock
FROM store_sales s
JOIN stock k ON s.store_key = k.store_key AND s.prod_key = k.prod_key AND s.trans_dt = k.cal_dt
JOIN cal c ON c.cal_dt = s.trans_dt
