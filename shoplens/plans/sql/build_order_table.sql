WITH loaded AS (
    SELECT DISTINCT * FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix
      AND event_name IN ('purchase', 'refund') AND ecommerce.transaction_id <> '(not set)'
), bought AS (
    SELECT ecommerce.transaction_id AS id, *,
           COALESCE(list_sum(list_transform(items, lambda x: x.quantity)), 0) AS units,
           MIN(event_timestamp) OVER (PARTITION BY ecommerce.transaction_id) AS first_at,
           COUNT(*) OVER (PARTITION BY ecommerce.transaction_id) AS purchase_rows
    FROM loaded WHERE event_name = 'purchase'
), refunds AS (
    SELECT ecommerce.transaction_id AS id, COALESCE(SUM(ecommerce.refund_value), 0) AS refunded
    FROM loaded WHERE event_name = 'refund' GROUP BY 1
)
SELECT id AS transaction_id, MAX(strptime(event_date, '%Y%m%d')::DATE) AS order_date,
       make_timestamp(first_at)::TIMESTAMPTZ AS ordered_at, MAX(user_pseudo_id) AS user_pseudo_id,
       MAX(COALESCE(ecommerce.purchase_revenue, 0)) AS revenue, MAX(units) AS units,
       MAX(purchase_rows) AS purchase_rows, COALESCE(MAX(refunded), 0) AS refunded
FROM bought LEFT JOIN refunds USING (id)
WHERE event_timestamp = first_at
GROUP BY id, first_at
