SELECT 'erp' AS schema_name, 'fx_rates' AS table_name, updated_at AS marker FROM erp_fx_rates
UNION ALL SELECT 'erp', 'revenue_postings', created_at FROM erp_revenue_postings
UNION ALL SELECT 'ops', 'customers', updated_at FROM ops_customers
UNION ALL SELECT 'ops', 'order_status_history', recorded_at FROM ops_order_status_history
UNION ALL SELECT 'ops', 'orders', created_at FROM ops_orders
