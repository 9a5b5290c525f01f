WITH items AS (
    SELECT event_timestamp AS at_us, unnest(items) AS item
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix AND event_name = 'purchase'
), numbered AS (
    SELECT at_us, item.item_id AS item_id, item.item_revenue AS revenue, item.quantity AS quantity,
           row_number() OVER () AS n
    FROM items
), priced AS (
    SELECT i.n, i.item_id, any_value(revenue) AS revenue, any_value(quantity) AS quantity,
           arg_max({'price': price}, valid_from).price AS price
    FROM numbered i LEFT JOIN product_catalog c ON c.item_id = i.item_id AND epoch_us(c.valid_from) <= i.at_us
    GROUP BY i.n, i.item_id
), sums AS (
    SELECT item_id,
           COALESCE(SUM(price * quantity) FILTER (WHERE revenue IS NOT NULL), 0) AS list_value,
           COALESCE(SUM(revenue) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL), 0) AS sold_value,
           COUNT(*) FILTER (WHERE price IS NULL OR quantity IS NULL OR revenue IS NULL) AS other_items
    FROM priced GROUP BY item_id
)
SELECT item_id, list_value, sold_value,
       CASE WHEN list_value <> 0 THEN sold_value / list_value END AS sold_share, other_items
FROM sums
