WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
instants AS (
    SELECT user_pseudo_id, event_timestamp AS ts, COUNT(*) AS n
    FROM loaded
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY 1, 2
), ordered AS (
    SELECT *, LAG(ts) OVER (PARTITION BY user_pseudo_id ORDER BY ts) AS prev
    FROM instants
), numbered AS (
    SELECT *, SUM(CASE WHEN prev IS NULL OR ts - prev > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_pseudo_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM ordered
)
SELECT user_pseudo_id, CAST(session_number AS INTEGER) AS session_number,
       make_timestamp(MIN(ts))::TIMESTAMPTZ AS session_start,
       make_timestamp(MAX(ts))::TIMESTAMPTZ AS session_end,
       CAST(SUM(n) AS BIGINT) AS events
FROM numbered
GROUP BY 1, 2
