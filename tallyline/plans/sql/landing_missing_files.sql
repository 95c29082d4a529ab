-- Required snapshot files that have not landed.
WITH f AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS feed,
           regexp_extract(regexp_extract(path, '([^/]*)$', 1),
                          '^(calendar|inventory|product|sales|store)_([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\.csv$',
                          ['t', 'y', 'm', 'd']) AS parts
    FROM landed_files
), s AS (
    SELECT feed, parts.t AS table_name,
           try_strptime(parts.y || '-' || lpad(parts.m, 2, '0') || '-' || lpad(parts.d, 2, '0'), '%Y-%m-%d')::DATE AS snapshot_date
    FROM f WHERE parts.t <> ''
), ok AS (SELECT * FROM s WHERE snapshot_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date FROM ok),
want AS (SELECT feed, snapshot_date, table_name FROM (SELECT DISTINCT feed FROM ok), days,
         (SELECT unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS table_name))
SELECT feed, snapshot_date, table_name, table_name || '_' || strftime(snapshot_date, '%Y-%m-%d') || '.csv' AS expected_name
FROM want w WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.feed = w.feed AND o.snapshot_date = w.snapshot_date
                                                  AND o.table_name = w.table_name)
