WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
per_day AS (SELECT parsed_event_date AS report_date, COUNT(*) AS day_rows FROM loaded GROUP BY 1),
per_visitor AS (
    SELECT parsed_event_date AS report_date, user_pseudo_id, COUNT(*) AS visitor_rows
    FROM loaded WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
)
SELECT v.report_date, v.user_pseudo_id, v.visitor_rows, d.day_rows,
       CAST(v.visitor_rows AS DOUBLE) / d.day_rows AS share
FROM per_visitor v JOIN per_day d USING (report_date)
WHERE v.visitor_rows >= d.day_rows * 0.05
