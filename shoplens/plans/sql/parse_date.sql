SELECT table_suffix, event_date,
       CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS parsed_date
FROM site_events
WHERE regexp_full_match(table_suffix, '[0-9]{8}')
