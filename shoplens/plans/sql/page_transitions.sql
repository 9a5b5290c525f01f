WITH views AS (
    SELECT DISTINCT user_pseudo_id AS visitor, event_timestamp AS at_us,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS visit,
           split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1) AS page
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix AND event_name = 'page_view'
), steps AS (
    SELECT visitor, visit, page, lag(page) OVER w AS before, lead(page) OVER w AS after
    FROM views WHERE visitor IS NOT NULL AND visit IS NOT NULL AND page IS NOT NULL
    WINDOW w AS (PARTITION BY visitor, visit ORDER BY at_us, page)
), moves AS (
    SELECT visitor, visit, page AS from_page, after AS to_page FROM steps
    UNION ALL
    SELECT visitor, visit, NULL, page FROM steps WHERE before IS NULL
)
SELECT from_page, to_page, COUNT(*) AS transitions, COUNT(DISTINCT (visitor, visit)) AS visits
FROM moves GROUP BY from_page, to_page
