WITH loaded AS (
    SELECT *, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
totals AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS report_week,
           traffic_source.source AS source, traffic_source.medium AS medium,
           COUNT(*) FILTER (event_name = 'session_start') AS sessions,
           COUNT(DISTINCT ecommerce.transaction_id) AS orders
    FROM loaded
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sessions > 0 THEN orders / sessions END AS conversion_rate
FROM totals
