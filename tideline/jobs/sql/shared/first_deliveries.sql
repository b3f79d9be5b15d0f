SELECT * EXCLUDE (dw_run_timestamp), count(*) OVER event AS deliveries, max(recorded_at) OVER event AS last_recorded_at
FROM ops_order_status_history
WINDOW event AS (PARTITION BY source_event_id)
QUALIFY row_number() OVER (event ORDER BY recorded_at, order_status_event_id) = 1
