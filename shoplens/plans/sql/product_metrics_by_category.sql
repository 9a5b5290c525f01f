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
latest AS (
    SELECT item_id, item_category AS category
    FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY valid_from DESC) = 1
)
SELECT CASE WHEN l.item_id IS NULL THEN '(unknown)' ELSE l.category END AS category,
       COUNT(*) AS items,
       CAST(COALESCE(SUM(CAST(i.item.item_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS total_revenue,
       CAST(COALESCE(SUM(i.item.quantity), 0) AS BIGINT) AS total_quantity_sold
FROM items_flat i
LEFT JOIN latest l ON l.item_id = i.item.item_id
WHERE i.event_name = 'purchase'
GROUP BY 1
