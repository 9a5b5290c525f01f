WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
s AS (SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id FROM loaded),
visits AS (
    SELECT user_pseudo_id, ga_session_id, MIN(parsed_event_date) AS report_date,
           bool_or(event_name = 'purchase') AS converted
    FROM s
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT report_date, COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE converted) AS converted,
       CAST(COUNT(*) FILTER (WHERE converted) AS DOUBLE) / COUNT(*) AS session_conversion
FROM visits
GROUP BY 1
