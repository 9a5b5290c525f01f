WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
)
SELECT event_date, item.item_name AS item_name, item.item_revenue AS item_revenue, item.quantity AS quantity
FROM (SELECT event_date, unnest(items) AS item FROM loaded)
WHERE item.item_name IS NOT NULL AND item.item_name <> '(not set)'
