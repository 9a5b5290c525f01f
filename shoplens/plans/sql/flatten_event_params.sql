WITH loaded AS (
    SELECT * EXCLUDE (table_suffix),
           CAST(strptime(event_date, '%Y%m%d') AS DATE) AS parsed_event_date
    FROM site_events
    WHERE regexp_full_match(table_suffix, '[0-9]{8}')
      AND event_date = table_suffix
      AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id,
       CAST(i - 1 AS INTEGER) AS param_index,
       event_params[i].key AS param_key,
       event_params[i].value.string_value AS string_value,
       event_params[i].value.int_value AS int_value,
       event_params[i].value.float_value AS float_value,
       event_params[i].value.double_value AS double_value
FROM loaded, range(1, len(event_params) + 1) AS r(i)
WHERE event_params IS NOT NULL
