-- Stock days with no sale of the same store, product and day.
SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand, max(out_of_stock_flg) AS out_of_stock_flg
FROM stock_levels k
WHERE NOT EXISTS (SELECT 1 FROM store_sales s
                  WHERE s.store_key = k.store_key AND s.prod_key = k.prod_key AND s.trans_dt = k.cal_dt)
GROUP BY ALL
