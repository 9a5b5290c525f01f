WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
pairs AS (SELECT DISTINCT user_pseudo_id, parsed_event_date AS day FROM loaded WHERE user_pseudo_id IS NOT NULL),
firsts AS (SELECT user_pseudo_id, MIN(day) AS first_day FROM pairs GROUP BY 1)
SELECT day AS report_date,
       COUNT(*) AS visitors,
       COUNT(*) FILTER (WHERE day = first_day) AS first_seen,
       COUNT(*) - COUNT(*) FILTER (WHERE day = first_day) AS returning
FROM pairs JOIN firsts USING (user_pseudo_id)
GROUP BY 1
