WITH copies AS (
    SELECT r, COUNT(*) AS n
    FROM (SELECT site_events AS r FROM site_events)
    GROUP BY r
), flagged AS (
    SELECT r.table_suffix AS table_suffix, n,
           regexp_replace(r.table_suffix, '^intraday_', '') AS day_text,
           r.event_date AS event_date,
           regexp_full_match(r.event_date, '[0-9]{8}') AND try_strptime(r.event_date, '%Y%m%d') IS NOT NULL AS valid,
           r.user_pseudo_id IS NULL AS no_visitor
    FROM copies
)
SELECT table_suffix,
       CAST(try_strptime(any_value(day_text), '%Y%m%d') AS DATE) AS shard_date,
       starts_with(table_suffix, 'intraday_') AS is_intraday,
       CAST(SUM(n) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(n) FILTER (WHERE event_date IS NULL), 0) AS BIGINT) AS null_date,
       CAST(COALESCE(SUM(n) FILTER (WHERE event_date IS NOT NULL AND NOT valid), 0) AS BIGINT) AS bad_date,
       CAST(COALESCE(SUM(n) FILTER (WHERE valid AND event_date <> day_text), 0) AS BIGINT) AS other_day,
       CAST(COALESCE(SUM(n) FILTER (WHERE no_visitor), 0) AS BIGINT) AS null_visitor,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows
FROM flagged
GROUP BY table_suffix
