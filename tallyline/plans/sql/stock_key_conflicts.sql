-- Store-product-days stated with different values.
SELECT cal_dt, store_key, prod_key, count(*) AS versions, min(inventory_on_hand_qty) AS min_on_hand,
       max(inventory_on_hand_qty) AS max_on_hand
FROM (SELECT DISTINCT * FROM stock_levels) GROUP BY ALL HAVING count(*) >= 2
