WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
v AS (
    SELECT parsed_event_date, user_pseudo_id,
           list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc
    FROM loaded WHERE event_name = 'page_view'
)
SELECT parsed_event_date AS report_date,
       CASE WHEN loc IS NULL THEN NULL WHEN strpos(loc, '?') > 0 THEN substr(loc, 1, strpos(loc, '?') - 1) ELSE loc END AS page_path,
       COUNT(*) AS views,
       COUNT(DISTINCT user_pseudo_id) AS visitors
FROM v
GROUP BY 1, 2
