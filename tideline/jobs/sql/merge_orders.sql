WITH newer AS (
    SELECT s.* FROM current_orders s LEFT JOIN current_loaded_orders t USING (order_id)
    WHERE t.updated_at IS NULL OR s.updated_at > t.updated_at
)
SELECT * EXCLUDE (dw_run_timestamp), false AS is_deleted, TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp FROM newer
UNION ALL
SELECT * EXCLUDE (dw_run_timestamp), if(is_deleted, TIMESTAMP '2025-05-01 02:00:00', dw_run_timestamp)
FROM (SELECT *, order_id NOT IN (SELECT order_id FROM ops_orders) AS is_deleted FROM current_loaded_orders)
ANTI JOIN newer USING (order_id)
