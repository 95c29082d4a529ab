-- Days of stock cover: on-hand over the mean daily quantity of the trailing 28 days.
WITH d AS (SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand FROM stock_levels GROUP BY ALL),
s AS (SELECT store_key, prod_key, trans_dt, sum(coalesce(sales_qty, 0)) AS qty FROM store_sales
      WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY ALL),
a AS (
    SELECT d.store_key, d.prod_key, d.cal_dt, d.on_hand,
           coalesce(sum(s.qty), 0)::DOUBLE / 28.0 AS avg_daily_qty
    FROM d LEFT JOIN s ON s.store_key = d.store_key AND s.prod_key = d.prod_key
                      AND s.trans_dt BETWEEN d.cal_dt - 27 AND d.cal_dt
    GROUP BY ALL
)
SELECT *, CASE WHEN avg_daily_qty > 0 THEN on_hand::DOUBLE / avg_daily_qty END AS days_of_supply FROM a
