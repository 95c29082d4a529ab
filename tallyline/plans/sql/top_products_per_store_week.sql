-- Five best-selling products by amount per ISO week and store.
WITH cal AS (SELECT cal_dt, max(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt),
w AS (
    SELECT c.yr_wk_num, store_key, prod_key, sum(coalesce(sales_amt, 0)) AS amount, sum(coalesce(sales_qty, 0)) AS qty
    FROM store_sales s JOIN cal c ON c.cal_dt = s.trans_dt
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY ALL
)
SELECT yr_wk_num, store_key, rank, prod_key, amount, qty FROM (
    SELECT *, row_number() OVER (PARTITION BY yr_wk_num, store_key ORDER BY amount DESC, prod_key) AS rank FROM w
) WHERE rank <= 5
