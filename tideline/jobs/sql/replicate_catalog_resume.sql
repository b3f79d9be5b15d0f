SELECT schema_name, table_name, loaded_rows AS rows_before,
       if((schema_name, table_name) < ('ops', 'order_status_history'), egress_volume, 0) AS rows_run_one,
       egress_volume - rows_run_one AS rows_run_two, cursor_after
FROM backlog
