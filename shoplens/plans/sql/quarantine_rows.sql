SELECT *
FROM (SELECT *, CASE WHEN event_date IS NULL THEN 'null_date'
                WHEN NOT regexp_full_match(event_date, '[0-9]{8}') OR try_strptime(event_date, '%Y%m%d') IS NULL THEN 'bad_date'
                WHEN event_date <> table_suffix THEN 'other_day' END AS reason
      FROM site_events
      WHERE regexp_full_match(table_suffix, '[0-9]{8}'))
WHERE reason IS NOT NULL
