WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
weeks AS (
    SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', parsed_event_date) AS DATE) AS week
    FROM loaded WHERE user_pseudo_id IS NOT NULL
),
cohorts AS (SELECT user_pseudo_id, MIN(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (
    SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active_visitors
    FROM weeks JOIN cohorts USING (user_pseudo_id)
    GROUP BY 1, 2
)
SELECT cohort_week, week_offset, cohort_size, active_visitors,
       CAST(active_visitors AS DOUBLE) / cohort_size AS retention
FROM active JOIN sizes USING (cohort_week)
