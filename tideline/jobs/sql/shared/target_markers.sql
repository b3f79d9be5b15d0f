SELECT 'ops' AS schema_name, 'orders' AS table_name, created_at AS marker, dw_run_timestamp FROM dw_orders
UNION ALL SELECT 'ops', 'customers', updated_at, dw_run_timestamp FROM dw_customers
