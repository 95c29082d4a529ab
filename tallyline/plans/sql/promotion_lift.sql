-- Mean daily quantity on promotion days against other days, per product category.
WITH d AS (SELECT store_key, prod_key, cal_dt, bool_or(promotion_flg) AS promo FROM stock_levels GROUP BY ALL),
s AS (SELECT store_key, prod_key, trans_dt, sum(coalesce(sales_qty, 0)) AS qty FROM store_sales
      WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY ALL),
p AS (SELECT prod_key, max(category_key) AS category_key FROM products WHERE prod_key IS NOT NULL GROUP BY prod_key),
x AS (
    SELECT p.category_key, d.promo, coalesce(s.qty, 0)::DOUBLE AS qty
    FROM d LEFT JOIN s ON s.store_key = d.store_key AND s.prod_key = d.prod_key AND s.trans_dt = d.cal_dt
    LEFT JOIN p ON p.prod_key = d.prod_key
    WHERE d.promo IS NOT NULL
), g AS (
    SELECT category_key, count(*) FILTER (WHERE promo) AS promo_days, count(*) FILTER (WHERE NOT promo) AS other_days,
           avg(qty) FILTER (WHERE promo) AS avg_qty_promo, avg(qty) FILTER (WHERE NOT promo) AS avg_qty_other
    FROM x GROUP BY category_key
)
SELECT *, CASE WHEN avg_qty_other <> 0 THEN avg_qty_promo / avg_qty_other END AS lift FROM g
