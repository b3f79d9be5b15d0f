SELECT * REPLACE (TIMESTAMP '2025-05-01 03:00:00' AS dw_run_timestamp) FROM erp_revenue_postings
WHERE created_at > (SELECT start FROM starting_cursors WHERE schema_name = 'erp' AND table_name = 'revenue_postings')
