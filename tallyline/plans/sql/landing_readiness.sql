WITH names AS (
    SELECT CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS feed,
           regexp_extract(path, '([^/]*)$', 1) AS name
    FROM landed_files
), snapshots AS (
    SELECT DISTINCT feed, split_part(name, '_', 1) AS table_name, try_cast(regexp_extract(name, '_([0-9-]+)\.csv$', 1) AS DATE) AS snapshot_date
    FROM names
    WHERE regexp_full_match(name, '(calendar|inventory|product|sales|store)_[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\.csv')
), known AS (
    SELECT * FROM snapshots WHERE snapshot_date IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date FROM known
), expected AS (
    SELECT feed, snapshot_date, unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS table_name
    FROM (SELECT DISTINCT feed FROM known), days
)
SELECT feed, snapshot_date, count(k.table_name) = 5 AS ready,
       coalesce(list(e.table_name ORDER BY e.table_name) FILTER (WHERE k.table_name IS NULL), []) AS missing
FROM expected e LEFT JOIN known k USING (feed, snapshot_date, table_name)
GROUP BY feed, snapshot_date
