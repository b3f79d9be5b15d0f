SELECT *, count(*) OVER history AS versions, min(dw_run_timestamp) OVER history AS first_loaded_at
FROM dw_customers WINDOW history AS (PARTITION BY customer_id) QUALIFY updated_at = max(updated_at) OVER history
