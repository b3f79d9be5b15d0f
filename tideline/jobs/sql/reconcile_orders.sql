WITH paired AS (
    SELECT order_id, s.created_at, s.updated_at AS source_updated_at, t.updated_at AS target_updated_at,
           to_json(s) AS at_source, to_json(t) AS at_target,
           [name FOR name IN list_sort(json_keys(at_source))
            IF name != 'dw_run_timestamp' AND (at_source ->> name) IS DISTINCT FROM (at_target ->> name)] AS changed
    FROM current_orders s FULL JOIN current_loaded_orders t USING (order_id)
)
SELECT order_id,
       CASE WHEN source_updated_at IS NULL THEN 'DELETED' WHEN target_updated_at IS NOT NULL THEN 'DIFFERENT'
            WHEN created_at > (SELECT start FROM starting_cursors WHERE schema_name = 'ops' AND table_name = 'orders')
            THEN 'PENDING' ELSE 'MISSED' END AS verdict,
       if(source_updated_at IS NULL OR target_updated_at IS NULL, NULL, array_to_string(changed, ',')) AS changed_columns,
       source_updated_at, target_updated_at
FROM paired WHERE len(changed) > 0 OR source_updated_at IS DISTINCT FROM target_updated_at
