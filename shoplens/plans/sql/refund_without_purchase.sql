WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
purchased AS (
    SELECT DISTINCT ecommerce.transaction_id AS t FROM loaded
    WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
), refunds AS (
    SELECT parsed_event_date, ecommerce.refund_value AS v,
           ecommerce.transaction_id IS NULL OR ecommerce.transaction_id = '(not set)'
           OR ecommerce.transaction_id NOT IN (SELECT t FROM purchased) AS orphan
    FROM loaded WHERE event_name = 'refund'
)
SELECT parsed_event_date AS report_date,
       COUNT(*) AS refunds,
       COUNT(*) FILTER (WHERE orphan) AS orphaned,
       CAST(COALESCE(SUM(CAST(CASE WHEN orphan THEN v END AS DECIMAL(28,6))), 0) AS DOUBLE) AS orphaned_value
FROM refunds
GROUP BY 1
