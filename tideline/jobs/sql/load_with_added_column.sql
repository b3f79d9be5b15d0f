SELECT * EXCLUDE (dw_run_timestamp), NULL AS internal_note, dw_run_timestamp FROM dw_customers
UNION ALL BY NAME
SELECT * REPLACE (TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp) FROM ops_customers
WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM dw_customers)
