SELECT * FROM dw_orders
UNION ALL
SELECT * REPLACE (TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp)
FROM ops_orders ANTI JOIN dw_orders USING (order_id, updated_at)
WHERE created_at + INTERVAL 72 HOUR > (SELECT start FROM starting_cursors WHERE schema_name = 'ops' AND table_name = 'orders')
