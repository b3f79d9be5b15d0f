SELECT order_id, new_status AS status, occurred_at AS status_since, order_status_event_id AS last_event_id,
       min(occurred_at) OVER history AS first_occurred_at, count(*) OVER history AS event_rows,
       bool_or(sla_status = 'BREACHED') OVER history AS ever_breached
FROM ops_order_status_history WINDOW history AS (PARTITION BY order_id)
QUALIFY row_number() OVER (history ORDER BY occurred_at DESC, order_status_event_id DESC) = 1
