SELECT order_status_event_id, order_id, occurred_at, previous_status, lag(new_status) OVER chain AS expected_status,
       lag(order_status_event_id) OVER chain AS prior_event_id
FROM first_deliveries WINDOW chain AS (PARTITION BY order_id ORDER BY occurred_at, order_status_event_id)
QUALIFY previous_status IS DISTINCT FROM expected_status
