WITH loaded AS (
    SELECT *, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
sold AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS report_month, event_name, unnest(items) AS item
    FROM loaded
    WHERE event_name IN ('purchase', 'refund')
),
totals AS (
    SELECT report_month, item.item_name AS product_name,
           CAST(COALESCE(SUM(item.quantity) FILTER (event_name = 'purchase'), 0) AS BIGINT) AS sold_quantity,
           CAST(COALESCE(SUM(item.quantity) FILTER (event_name = 'refund'), 0) AS BIGINT) AS refunded_quantity
    FROM sold
    WHERE item.item_name <> '(not set)'
    GROUP BY 1, 2
)
SELECT *, CASE WHEN sold_quantity <> 0 THEN refunded_quantity / sold_quantity END AS refund_rate
FROM totals
