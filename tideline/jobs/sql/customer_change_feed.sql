WITH cells AS (
    UNPIVOT (
        SELECT customer_id, updated_at, COLUMNS(* EXCLUDE (customer_id, created_at, updated_at, dw_run_timestamp))::VARCHAR
        FROM dw_customers
    ) ON COLUMNS(* EXCLUDE (customer_id, updated_at)) INTO NAME column_name VALUE new_value
)
SELECT customer_id, updated_at, column_name, lag(updated_at) OVER history AS previous_updated_at,
       lag(new_value) OVER history AS old_value, new_value
FROM cells WINDOW history AS (PARTITION BY customer_id, column_name ORDER BY updated_at)
QUALIFY old_value != new_value
