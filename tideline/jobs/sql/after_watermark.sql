SELECT * EXCLUDE (dw_run_timestamp) FROM ops_orders
WHERE created_at > coalesce(
    (SELECT highest_watermark FROM watermark_logs WHERE schema_name = 'ops' AND table_name = 'orders'), '1970-01-01'
)
