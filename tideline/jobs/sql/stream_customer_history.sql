SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT * EXCLUDE (internal_note, dw_run_timestamp) FROM ops_customers
    UNION ALL
    SELECT * EXCLUDE (dw_run_timestamp) FROM dw_customers ANTI JOIN ops_customers USING (customer_id, updated_at)
)
