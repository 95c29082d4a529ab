-- Store-product-days with sales but no stock row.
SELECT s.* FROM (
    SELECT store_key, prod_key, trans_dt AS sales_date, count(*) AS lines,
           sum(coalesce(sales_qty, 0)) AS qty, sum(coalesce(sales_amt, 0)) AS amount,
           sum(coalesce(sales_cost, 0)) AS cost
    FROM store_sales
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
    GROUP BY ALL
) s
WHERE NOT EXISTS (SELECT 1 FROM stock_levels k
                  WHERE k.store_key = s.store_key AND k.prod_key = s.prod_key AND k.cal_dt = s.sales_date)
