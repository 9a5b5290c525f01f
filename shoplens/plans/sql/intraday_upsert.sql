WITH days AS (SELECT CAST(d AS DATE) AS load_date FROM generate_series(DATE '2020-11-01', DATE '2021-01-31', INTERVAL 1 DAY) AS t(d)),
shards AS (
    SELECT table_suffix, regexp_replace(table_suffix, '^intraday_', '') AS day_text,
           COUNT(*) FILTER (WHERE event_date = regexp_replace(table_suffix, '^intraday_', '')) AS g
    FROM site_events
    GROUP BY 1
),
chosen AS (
    SELECT d.load_date,
           COALESCE(daily.g, intra.g) AS rows_loaded,
           CASE WHEN daily.table_suffix IS NOT NULL THEN 'daily'
                WHEN intra.table_suffix IS NOT NULL THEN 'intraday' END AS source
    FROM days d
    LEFT JOIN shards daily ON daily.table_suffix = strftime(d.load_date, '%Y%m%d')
    LEFT JOIN shards intra ON intra.table_suffix = 'intraday_' || strftime(d.load_date, '%Y%m%d')
)
SELECT load_date, source, rows_loaded FROM chosen WHERE source IS NOT NULL
