WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
)
SELECT parsed_event_date AS report_date,
       CAST(COALESCE(SUM(CAST(ecommerce.purchase_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS gross_revenue,
       CAST(COALESCE(SUM(CAST(ecommerce.refund_value AS DECIMAL(28,6))), 0) AS DOUBLE) AS refund_amount
FROM loaded GROUP BY 1
