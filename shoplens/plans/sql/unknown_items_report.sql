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
)
SELECT item.item_id AS item_id,
       COUNT(*) AS items,
       CAST(COALESCE(SUM(CAST(item.item_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT item.item_name) AS names
FROM items_flat
WHERE event_name = 'purchase'
  AND (item.item_id IS NULL OR item.item_id NOT IN (SELECT item_id FROM product_catalog))
GROUP BY 1
