-- Trailing four calendar weeks of sales per store and product.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
weeks AS (SELECT yr_wk_num, row_number() OVER (ORDER BY yr_wk_num) AS idx
          FROM (SELECT DISTINCT yr_wk_num FROM cal WHERE yr_wk_num IS NOT NULL)),
w AS (
    SELECT c.yr_wk_num, k.idx, store_key, prod_key, sum(coalesce(sales_amt, 0)) AS amount, sum(coalesce(sales_qty, 0)) AS qty
    FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt JOIN weeks k ON k.yr_wk_num = c.yr_wk_num
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL
)
SELECT a.store_key, a.prod_key, a.yr_wk_num, sum(b.amount) AS amount_4w, sum(b.qty) AS qty_4w,
       count(*)::INTEGER AS weeks_with_sales
FROM w a JOIN w b ON a.store_key = b.store_key AND a.prod_key = b.prod_key AND b.idx BETWEEN a.idx - 3 AND a.idx
GROUP BY a.store_key, a.prod_key, a.yr_wk_num
