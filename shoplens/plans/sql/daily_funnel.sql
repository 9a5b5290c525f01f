WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
)
SELECT parsed_event_date AS report_date,
       COUNT(DISTINCT user_pseudo_id) AS visitors,
       COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'view_item') AS viewed,
       COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'add_to_cart') AS carted,
       COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'begin_checkout') AS checked_out,
       COUNT(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'purchase') AS purchased
FROM loaded
WHERE user_pseudo_id IS NOT NULL
GROUP BY 1
