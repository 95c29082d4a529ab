-- One cleaned row per product and store key.
WITH p AS (SELECT prod_key, max(prod_name) AS prod_name, max(status_code_name) AS status_code_name,
                  max(category_name) AS category_name FROM products WHERE prod_key IS NOT NULL GROUP BY prod_key),
s AS (SELECT store_key, max(store_desc) AS store_desc, max(region) AS region FROM stores WHERE store_key IS NOT NULL GROUP BY store_key)
SELECT 'product' AS kind, prod_key AS key_value,
       regexp_replace(trim(prod_name, E' \t\n\r\x0B\x0C '), '\s+', ' ', 'g') AS label,
       lower(trim(status_code_name, E' \t\n\r\x0B\x0C ')) AS status, category_name AS group_name
FROM p
UNION ALL
SELECT 'store', store_key, regexp_replace(trim(store_desc, E' \t\n\r\x0B\x0C '), '\s+', ' ', 'g'), NULL, region FROM s
