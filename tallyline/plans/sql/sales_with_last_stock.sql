WITH days AS (
    SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand, max(inventory_on_order_qty) AS on_order,
           max(out_of_stock_flg) AS out_of_stock_flg
    FROM stock_levels
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT trans_id, store_key, prod_key, trans_dt, sales_qty
    FROM store_sales
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
)
SELECT l.trans_id, l.store_key, l.prod_key, l.trans_dt, l.sales_qty, d.cal_dt AS stock_dt,
       CAST(l.trans_dt - d.cal_dt AS INTEGER) AS stock_age_days, d.on_hand, d.on_order, d.out_of_stock_flg
FROM lines l
ASOF LEFT JOIN days d ON l.store_key = d.store_key AND l.prod_key = d.prod_key AND l.trans_dt >= d.cal_dt
