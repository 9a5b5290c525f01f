WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
copies AS (
    SELECT r, COUNT(*) AS n
    FROM (SELECT loaded AS r FROM loaded)
    GROUP BY r
)
SELECT r.event_date AS event_date,
       CAST(SUM(n) AS BIGINT) AS rows,
       COUNT(*) AS distinct_rows,
       CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(SUM(n - 1) FILTER (WHERE r.event_name = 'purchase'), 0) AS BIGINT) AS repeated_purchases,
       CAST(COALESCE(SUM(CAST(r.ecommerce.purchase_revenue AS DECIMAL(28,6)) * (n - 1)), 0) AS DOUBLE) AS inflated_revenue
FROM copies
GROUP BY 1
