-- Product pairs sharing at least 20 baskets.
WITH b AS (SELECT DISTINCT trans_id, prod_key FROM store_sales WHERE prod_key IS NOT NULL),
n AS (SELECT prod_key, count(*) AS baskets FROM b GROUP BY prod_key)
SELECT x.prod_key AS prod_a, y.prod_key AS prod_b, count(*) AS baskets_both, na.baskets AS baskets_a, nb.baskets AS baskets_b,
       count(*)::DOUBLE / na.baskets AS confidence_ab, count(*)::DOUBLE / nb.baskets AS confidence_ba
FROM b x JOIN b y ON x.trans_id = y.trans_id AND x.prod_key < y.prod_key
JOIN n na ON na.prod_key = x.prod_key JOIN n nb ON nb.prod_key = y.prod_key
GROUP BY x.prod_key, y.prod_key, na.baskets, nb.baskets HAVING count(*) >= 20
