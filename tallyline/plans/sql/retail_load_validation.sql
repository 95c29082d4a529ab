-- Rows breaking declared length and not-null limits.
WITH v AS (
    SELECT 'stores' AS table_name, c AS column_name, 'max_length' AS rule, count(*) AS violations
    FROM (UNPIVOT (SELECT length(store_num) > 30 AS store_num, length(store_desc) > 150 AS store_desc,
                          length(addr) > 500 AS addr, length(city) > 50 AS city, length(region) > 100 AS region,
                          length(cntry_cd) > 30 AS cntry_cd, length(cntry_nm) > 150 AS cntry_nm,
                          length(postal_zip_cd) > 10 AS postal_zip_cd, length(prov_state_desc) > 30 AS prov_state_desc,
                          length(prov_state_cd) > 30 AS prov_state_cd, length(store_type_cd) > 30 AS store_type_cd,
                          length(store_type_desc) > 150 AS store_type_desc, length(market_name) > 150 AS market_name,
                          length(submarket_name) > 150 AS submarket_name FROM stores)
          ON COLUMNS(*) INTO NAME c VALUE bad)
    WHERE bad GROUP BY ALL
    UNION ALL
    SELECT 'retail_calendar', c, 'max_length', count(*)
    FROM (UNPIVOT (SELECT length(cal_type_desc) > 20 AS cal_type_desc, length(day_of_wk_num) > 30 AS day_of_wk_num
                   FROM retail_calendar) ON COLUMNS(*) INTO NAME c VALUE bad)
    WHERE bad GROUP BY ALL
    UNION ALL
    SELECT 'retail_calendar', 'cal_dt', 'not_null', count(*) FROM retail_calendar WHERE cal_dt IS NULL
)
SELECT * FROM v WHERE violations > 0
