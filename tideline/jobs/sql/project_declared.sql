SELECT * EXCLUDE (internal_note, dw_run_timestamp) FROM ops_customers
