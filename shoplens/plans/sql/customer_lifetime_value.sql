WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
)
SELECT user_pseudo_id,
       COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       COUNT(DISTINCT ecommerce.transaction_id) FILTER (WHERE event_name = 'purchase' AND ecommerce.transaction_id <> '(not set)') AS orders,
       CAST(COALESCE(SUM(CAST(CASE WHEN event_name = 'purchase' THEN ecommerce.purchase_revenue END AS DECIMAL(28,6))), 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(CAST(CASE WHEN event_name = 'refund' THEN ecommerce.refund_value END AS DECIMAL(28,6))), 0) AS DOUBLE) AS refunds,
       MIN(parsed_event_date) FILTER (WHERE event_name = 'purchase') AS first_purchase,
       MAX(parsed_event_date) FILTER (WHERE event_name = 'purchase') AS last_purchase
FROM loaded
WHERE user_pseudo_id IS NOT NULL AND event_name IN ('purchase', 'refund')
GROUP BY 1
