-- Fact keys pointing to no dimension row.
SELECT 'sales' AS source, 'product' AS dimension, prod_key AS key_value, count(*) AS rows FROM store_sales
WHERE prod_key IS NOT NULL AND prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'sales', 'store', store_key, count(*) FROM store_sales
WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'stock', 'product', prod_key, count(*) FROM stock_levels
WHERE prod_key IS NOT NULL AND prod_key NOT IN (SELECT prod_key FROM products WHERE prod_key IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'stock', 'store', store_key, count(*) FROM stock_levels
WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM stores WHERE store_key IS NOT NULL) GROUP BY ALL
