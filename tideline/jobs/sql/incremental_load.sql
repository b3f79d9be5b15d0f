WITH delta AS (
    SELECT * REPLACE (TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp) FROM ops_orders
    WHERE created_at > (SELECT start FROM starting_cursors WHERE schema_name = 'ops' AND table_name = 'orders')
)
SELECT * FROM dw_orders
UNION ALL
SELECT * FROM delta WHERE NOT EXISTS (SELECT 1 FROM delta JOIN dw_orders USING (order_id, updated_at))
