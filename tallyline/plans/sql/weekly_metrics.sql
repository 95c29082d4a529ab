-- Weekly sales and stock metrics per ISO week, store and product (DuckDB dialect).
-- Stock is reduced to one row per store, product and day; days with and without
-- sales are matched both ways; decimals round half up from the exact quotient.
WITH cal AS (
    SELECT cal_dt, max(yr_wk_num) AS yr_wk_num
    FROM retail_calendar WHERE cal_dt IS NOT NULL GROUP BY cal_dt
), day_sales AS (
    SELECT store_key, prod_key, trans_dt AS cal_dt,
           sum(coalesce(sales_qty, 0)) AS qty,
           sum(coalesce(sales_amt, 0)) AS amount,
           sum(coalesce(sales_cost, 0)) AS cost
    FROM store_sales
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
    GROUP BY ALL
), day_stock AS (
    SELECT store_key, prod_key, cal_dt,
           max(inventory_on_hand_qty) AS on_hand,
           max(inventory_on_order_qty) AS on_order,
           max(out_of_stock_flg) AS flag
    FROM stock_levels GROUP BY ALL
), days AS (
    SELECT c.yr_wk_num,
           coalesce(s.store_key, k.store_key) AS store_key,
           coalesce(s.prod_key, k.prod_key) AS prod_key,
           c.cal_dt,
           coalesce(s.qty, 0) AS qty, coalesce(s.amount, 0) AS amount, coalesce(s.cost, 0) AS cost,
           k.on_hand, k.on_order, k.flag,
           k.cal_dt IS NOT NULL AS has_stock
    FROM day_sales s
    FULL OUTER JOIN day_stock k
      ON s.store_key = k.store_key AND s.prod_key = k.prod_key AND s.cal_dt = k.cal_dt
    JOIN cal c ON c.cal_dt = coalesce(s.cal_dt, k.cal_dt)
), weeks AS (
    SELECT yr_wk_num, store_key, prod_key,
           sum(qty) AS qty, sum(amount) AS amount, sum(cost) AS cost,
           arg_max_null(on_hand, cal_dt) FILTER (WHERE has_stock) AS on_hand,
           arg_max_null(on_order, cal_dt) FILTER (WHERE has_stock) AS on_order,
           count(*) FILTER (WHERE flag = 1) AS flag_days,
           count(flag) AS known_flag_days,
           count(*) FILTER (WHERE has_stock AND on_hand < qty) AS low_days,
           sum(CASE WHEN flag = 1 THEN amount - on_hand ELSE 0 END) AS potential,
           sum(CASE WHEN flag = 1 THEN amount ELSE 0 END) AS impact
    FROM days GROUP BY ALL
)
SELECT yr_wk_num::INTEGER AS yr_wk_num, store_key::BIGINT AS store_key, prod_key::BIGINT AS prod_key,
       qty::DECIMAL(18,2) AS sum_sales_qty,
       amount::DECIMAL(18,2) AS sum_sales_amt,
       CASE WHEN qty = 0 THEN NULL ELSE
           (sign(amount) * sign(qty)
            * ((abs(amount * 100)::HUGEINT * 200 + abs(qty * 100)::HUGEINT)
               // (2 * abs(qty * 100)::HUGEINT)))::DECIMAL(38,0) / 100
       END::DECIMAL(18,2) AS avg_price,
       on_hand::DECIMAL(18,2) AS stock_level,
       on_order::DECIMAL(18,2) AS order_level,
       cost::DECIMAL(18,2) AS sales_cost,
       100.0 * (1.0 - flag_days::DOUBLE / nullif(known_flag_days, 0)::DOUBLE) AS in_stock_store_percentage,
       low_days::BIGINT AS low_stock_level,
       potential::DECIMAL(18,2) AS potential_low_stock_level,
       impact::DECIMAL(18,2) AS no_stock_impact,
       low_days::BIGINT AS low_stock_instance,
       flag_days::BIGINT AS no_stock_instance,
       on_hand::DOUBLE / nullif(qty, 0)::DOUBLE AS on_hand_stock_weekly_supply
FROM weeks
