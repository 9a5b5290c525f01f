WITH bounds AS (
    SELECT MIN(CAST(strptime(table_suffix, '%Y%m%d') AS DATE)) AS first_day,
           MAX(CAST(strptime(table_suffix, '%Y%m%d') AS DATE)) AS last_day
    FROM site_events WHERE regexp_full_match(table_suffix, '[0-9]{8}')
)
SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS day_text, CAST(d AS DATE) AS day
FROM bounds, generate_series(first_day, last_day, INTERVAL 1 DAY) AS t(d)
