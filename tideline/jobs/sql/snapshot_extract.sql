SELECT ts, event_id, event_type, props, value, TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp FROM events
