SELECT DATE '2020-12-15' AS load_date,
       COUNT(*) AS rows_appended,
       COUNT(*) AS rows_in_day
FROM site_events
WHERE table_suffix = '20201215' AND event_date = table_suffix
