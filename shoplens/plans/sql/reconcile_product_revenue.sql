WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
items_flat AS (
    SELECT parsed_event_date, event_name, ecommerce.transaction_id AS transaction_id, unnest(items) AS item
    FROM loaded
),
gross AS (
    SELECT parsed_event_date AS report_date, CAST(COALESCE(SUM(CAST(ecommerce.purchase_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS gross_revenue
    FROM loaded GROUP BY 1
),
item_totals AS (
    SELECT parsed_event_date AS report_date,
           CAST(COALESCE(SUM(CAST(CASE WHEN item.item_name IS NOT NULL AND item.item_name <> '(not set)' THEN item.item_revenue END AS DECIMAL(28,6))), 0) AS DOUBLE) AS named_item_revenue,
           CAST(COALESCE(SUM(CAST(item.item_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS all_item_revenue
    FROM items_flat WHERE event_name = 'purchase' GROUP BY 1
)
SELECT g.report_date,
       g.gross_revenue,
       COALESCE(t.named_item_revenue, 0.0) AS named_item_revenue,
       COALESCE(t.all_item_revenue, 0.0) AS all_item_revenue,
       COALESCE(t.all_item_revenue, 0.0) - COALESCE(t.named_item_revenue, 0.0) AS unnamed_item_revenue,
       g.gross_revenue - COALESCE(t.all_item_revenue, 0.0) AS gap
FROM gross g LEFT JOIN item_totals t USING (report_date)
