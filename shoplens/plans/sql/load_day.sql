SELECT DATE '2020-12-15' AS load_date,
       COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE event_date = table_suffix) AS rows_loaded,
       COUNT(*) FILTER (WHERE event_date IS DISTINCT FROM table_suffix) AS rows_quarantined,
       'loaded' AS status
FROM site_events
WHERE table_suffix = '20201215'
