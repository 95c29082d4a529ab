-- Week-over-week sales change per store and product.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
weeks AS (SELECT yr_wk_num, lag(yr_wk_num) OVER (ORDER BY yr_wk_num) AS prev_wk
          FROM (SELECT DISTINCT yr_wk_num FROM cal WHERE yr_wk_num IS NOT NULL)),
w AS (
    SELECT c.yr_wk_num, store_key, prod_key, sum(coalesce(sales_amt, 0)) AS amount
    FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL
)
SELECT w.store_key, w.prod_key, w.yr_wk_num, w.amount, p.amount AS prev_amount,
       CASE WHEN p.amount <> 0 THEN 100.0 * (w.amount - p.amount)::DOUBLE / p.amount::DOUBLE END AS change_pct
FROM w JOIN weeks k ON k.yr_wk_num = w.yr_wk_num
LEFT JOIN w p ON p.store_key = w.store_key AND p.prod_key = w.prod_key AND p.yr_wk_num = k.prev_wk
