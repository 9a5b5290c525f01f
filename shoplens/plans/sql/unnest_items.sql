WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       ecommerce.transaction_id AS transaction_id,
       CAST(i - 1 AS INTEGER) AS item_index,
       items[i].item_id AS item_id, items[i].item_name AS item_name,
       items[i].item_brand AS item_brand, items[i].item_category AS item_category,
       items[i].price AS price, items[i].quantity AS quantity,
       items[i].item_revenue AS item_revenue, items[i].coupon AS coupon
FROM loaded, range(1, len(items) + 1) AS r(i)
WHERE items IS NOT NULL
