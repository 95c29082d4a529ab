WITH lines AS (
    SELECT *, CASE WHEN trans_dt IS NULL OR trans_dt NOT IN (SELECT cal_dt FROM retail_calendar WHERE cal_dt IS NOT NULL) THEN 'date'
                   WHEN store_key IS NULL OR store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL) THEN 'store'
                   WHEN prod_key IS NULL OR prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL) THEN 'product'
              END AS reject_reason
    FROM (SELECT DISTINCT * FROM store_sales)
)
SELECT l.*,
       CASE WHEN reject_reason IS NULL THEN (SELECT max(yr_wk_num) FROM retail_calendar c WHERE c.cal_dt = l.trans_dt) END AS yr_wk_num,
       CASE WHEN reject_reason IS NULL THEN (SELECT max(yr_mnth_num) FROM retail_calendar c WHERE c.cal_dt = l.trans_dt) END AS yr_mnth_num,
       CASE WHEN reject_reason IS NULL THEN (SELECT max(region) FROM stores s WHERE s.store_key = l.store_key) END AS region,
       CASE WHEN reject_reason IS NULL THEN (SELECT max(category_key) FROM products p WHERE p.prod_key = l.prod_key) END AS category_key,
       CASE WHEN reject_reason IS NULL THEN (SELECT max(category_name) FROM products p WHERE p.prod_key = l.prod_key) END AS category_name
FROM lines l
