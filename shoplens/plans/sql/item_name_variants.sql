WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
names AS (
    SELECT item.item_name AS name, COUNT(*) AS n
    FROM (SELECT event_name, unnest(items) AS item FROM loaded)
    WHERE event_name = 'purchase' AND item.item_name IS NOT NULL AND item.item_name <> '(not set)'
    GROUP BY 1
),
folded AS (
    SELECT lower(regexp_replace(
               trim(nfc_normalize(name), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
               '\s+', ' ', 'g')) AS folded_name, n
    FROM names
)
SELECT folded_name, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS items
FROM folded
GROUP BY 1
HAVING COUNT(*) >= 2
