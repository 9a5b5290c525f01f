WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
d AS (SELECT parsed_event_date, epoch_us(received_at) - event_timestamp AS delay FROM loaded)
SELECT parsed_event_date AS report_date,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE delay > 3600000000) AS late_1h,
       COUNT(*) FILTER (WHERE delay > 86400000000) AS late_24h,
       MAX(delay) / 1000000.0 AS max_delay_seconds,
       COUNT(*) FILTER (WHERE delay < 0) AS early_rows
FROM d
GROUP BY 1
