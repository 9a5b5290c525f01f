WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
s AS (SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id FROM loaded)
SELECT user_pseudo_id, ga_session_id,
       make_timestamp(MIN(event_timestamp))::TIMESTAMPTZ AS session_start,
       make_timestamp(MAX(event_timestamp))::TIMESTAMPTZ AS session_end,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       COUNT(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       CAST(COALESCE(SUM(CAST(ecommerce.purchase_revenue AS DECIMAL(28,6))), 0) AS DOUBLE) AS revenue
FROM s
WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY 1, 2
