SELECT column_name,
       column_name = 'parsed_event_date' AS is_partition,
       CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('event_date'), ('event_timestamp'), ('event_name'), ('event_params'), ('user_id'), ('user_pseudo_id'), ('user_first_touch_timestamp'), ('device'), ('geo'), ('traffic_source'), ('stream_id'), ('platform'), ('ecommerce'), ('items'), ('received_at'), ('ingestion_timestamp'), ('parsed_event_date')) AS t(column_name)
