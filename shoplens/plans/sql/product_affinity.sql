WITH bought AS (
    SELECT ecommerce.transaction_id AS id, strptime(event_date, '%Y%m%d')::DATE AS day, items
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix
      AND event_name = 'purchase' AND ecommerce.transaction_id <> '(not set)'
), weeks AS (
    SELECT id, date_trunc('week', MIN(day))::DATE AS report_week FROM bought GROUP BY id
), products AS (
    SELECT DISTINCT id, item.item_name AS name
    FROM (SELECT id, unnest(items) AS item FROM bought)
    WHERE item.item_name <> '(not set)'
)
SELECT report_week, a.name AS product_a, b.name AS product_b, COUNT(*) AS transactions
FROM products a JOIN products b ON a.id = b.id AND a.name < b.name JOIN weeks ON weeks.id = a.id
GROUP BY ALL
