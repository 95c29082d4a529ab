WITH days AS (
    SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand, coalesce(max(waste_qty), 0) AS wasted
    FROM stock_levels WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND cal_dt IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT store_key, prod_key, trans_dt, sum(sales_qty) AS qty FROM store_sales GROUP BY ALL
)
SELECT d.store_key, d.prod_key, d.cal_dt, p.on_hand AS opening, coalesce(s.qty, 0) AS sold, d.wasted, d.on_hand AS closing,
       d.on_hand - p.on_hand + coalesce(s.qty, 0) + d.wasted AS unexplained
FROM days d
JOIN days p ON p.store_key = d.store_key AND p.prod_key = d.prod_key AND p.cal_dt + 1 = d.cal_dt
LEFT JOIN sold s ON s.store_key = d.store_key AND s.prod_key = d.prod_key AND s.trans_dt = d.cal_dt
