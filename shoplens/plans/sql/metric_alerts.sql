WITH loaded AS (
    SELECT strptime(event_date, '%Y%m%d')::DATE AS day, event_name, ecommerce.purchase_revenue AS revenue,
           ecommerce.transaction_id AS id, geo.country AS country, device.category AS device, traffic_source.source AS source
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}') AND event_date = table_suffix
), grouped AS (
    SELECT *, 'all' AS dimension, NULL AS value FROM loaded
    UNION ALL SELECT *, 'country', country FROM loaded
    UNION ALL SELECT *, 'device', device FROM loaded
    UNION ALL SELECT *, 'source', source FROM loaded
), daily AS (
    SELECT day, dimension, value, COALESCE(SUM(revenue), 0) AS revenue, COUNT(DISTINCT id)::DOUBLE AS orders,
           (COUNT(*) FILTER (event_name = 'session_start'))::DOUBLE AS sessions
    FROM grouped GROUP BY day, dimension, value
), long AS (
    UNPIVOT daily ON revenue, orders, sessions INTO NAME metric VALUE actual
), days AS (
    SELECT unnest(generate_series(MIN(day) + INTERVAL 28 DAY, MAX(day), INTERVAL 1 DAY))::DATE AS day FROM loaded
), cells AS (
    SELECT d.day, g.* FROM days d, (SELECT DISTINCT dimension, value, metric FROM long) g
), levels AS (
    SELECT c.day AS report_date, c.dimension, c.value, c.metric,
           COALESCE(MAX(l.actual) FILTER (l.day = c.day), 0) AS actual,
           list_sort([COALESCE(MAX(l.actual) FILTER (l.day = c.day - 7), 0), COALESCE(MAX(l.actual) FILTER (l.day = c.day - 14), 0),
                      COALESCE(MAX(l.actual) FILTER (l.day = c.day - 21), 0), COALESCE(MAX(l.actual) FILTER (l.day = c.day - 28), 0)]) AS past
    FROM cells c LEFT JOIN long l
      ON l.dimension = c.dimension AND l.value IS NOT DISTINCT FROM c.value AND l.metric = c.metric
    GROUP BY ALL
)
SELECT report_date, dimension, value, metric, actual, (past[2] + past[3]) / 2 AS expected
FROM levels
WHERE (actual < (past[2] + past[3]) / 4 OR actual > past[2] + past[3]) AND GREATEST(actual, (past[2] + past[3]) / 2) >= 100
