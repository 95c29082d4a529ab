-- Fact dates with no calendar row.
SELECT 'sales' AS source, trans_dt AS fact_date, count(*) AS rows FROM store_sales
WHERE trans_dt IS NOT NULL AND trans_dt NOT IN (SELECT cal_dt FROM retail_calendar WHERE cal_dt IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'stock', cal_dt, count(*) FROM stock_levels
WHERE cal_dt IS NOT NULL AND cal_dt NOT IN (SELECT cal_dt FROM retail_calendar WHERE cal_dt IS NOT NULL) GROUP BY ALL
