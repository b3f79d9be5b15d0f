SELECT order_id, status AS header_status, updated_at AS header_updated_at, new_status AS event_status,
       occurred_at AS event_occurred_at,
       CASE WHEN occurred_at IS NULL THEN 'NO_EVENTS' WHEN occurred_at > updated_at THEN 'HEADER_BEHIND'
            ELSE 'EVENTS_BEHIND' END AS verdict
FROM current_orders LEFT JOIN ops_order_status_history USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY occurred_at DESC, order_status_event_id DESC) = 1
    AND status IS DISTINCT FROM new_status
