SELECT * REPLACE (TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp),
       row_number() OVER (ORDER BY recorded_at, order_status_event_id) AS row_position,
       ceil(row_position / 10000)::BIGINT AS batch_number
FROM ops_order_status_history WHERE recorded_at > TIMESTAMP '2025-02-01'
