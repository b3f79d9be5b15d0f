SELECT lag(order_status_event_id) OVER serial + 1 AS first_missing_id, order_status_event_id - 1 AS last_missing_id,
       last_missing_id - first_missing_id + 1 AS missing_ids, lag(recorded_at) OVER serial AS recorded_before,
       recorded_at AS recorded_after
FROM ops_order_status_history WINDOW serial AS (ORDER BY order_status_event_id) QUALIFY missing_ids > 0
