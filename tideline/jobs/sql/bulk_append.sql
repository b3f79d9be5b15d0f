SELECT * REPLACE (TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp) FROM erp_revenue_postings
