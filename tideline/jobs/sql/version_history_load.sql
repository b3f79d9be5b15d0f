SELECT * FROM dw_customers
UNION ALL
SELECT * EXCLUDE (internal_note, dw_run_timestamp), TIMESTAMP '2025-05-01 02:00:00' FROM ops_customers
WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01') FROM dw_customers)
