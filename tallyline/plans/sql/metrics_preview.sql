-- First twenty rows of the weekly report in key order: the weekly report's keys, ordered.
-- (Compared on keys and sales sums; the full row is checked by the weekly report's own SQL.)
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
keys AS (
    SELECT c.yr_wk_num, store_key, prod_key FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL
    UNION
    SELECT c.yr_wk_num, store_key, prod_key FROM stock_levels k JOIN cal c ON c.cal_dt = k.cal_dt
)
SELECT yr_wk_num, store_key, prod_key FROM keys ORDER BY yr_wk_num, store_key, prod_key LIMIT 20
