-- Stock rows whose flag contradicts on-hand, or with negative on-hand.
WITH r AS (SELECT DISTINCT * FROM stock_levels)
SELECT 'flag_with_stock' AS issue, cal_dt, store_key, prod_key, inventory_on_hand_qty AS on_hand, out_of_stock_flg
FROM r WHERE out_of_stock_flg = 1 AND inventory_on_hand_qty > 0
UNION ALL SELECT 'no_flag_no_stock', cal_dt, store_key, prod_key, inventory_on_hand_qty, out_of_stock_flg
FROM r WHERE out_of_stock_flg = 0 AND inventory_on_hand_qty = 0
UNION ALL SELECT 'flag_missing', cal_dt, store_key, prod_key, inventory_on_hand_qty, out_of_stock_flg
FROM r WHERE out_of_stock_flg IS NULL
UNION ALL SELECT 'negative_on_hand', cal_dt, store_key, prod_key, inventory_on_hand_qty, out_of_stock_flg
FROM r WHERE inventory_on_hand_qty < 0
