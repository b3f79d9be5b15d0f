SELECT table_name, entity_id, updated_at, marker, if(marker = start, 'AT_CURSOR', 'BELOW_CURSOR') AS reason
FROM (
    SELECT 'orders' AS table_name, order_id AS entity_id, updated_at, created_at AS marker
    FROM ops_orders ANTI JOIN dw_orders USING (order_id)
    UNION ALL
    SELECT 'customers', customer_id, updated_at, updated_at FROM ops_customers ANTI JOIN dw_customers USING (customer_id, updated_at)
) JOIN starting_cursors USING (table_name)
WHERE schema_name = 'ops' AND marker <= start
