WITH declared AS (
    SELECT *, bool_and(source_exists) OVER (PARTITION BY schema_name) AS accepted
    FROM catalog_tables JOIN live_tables USING (schema_name, table_name) JOIN starting_cursors USING (schema_name, table_name)
)
SELECT schema_name, table_name, 'SOURCE_MISSING' AS action, NULL::INT AS column_count, NULL::TIMESTAMP AS highest_watermark
FROM declared WHERE NOT source_exists
UNION ALL
SELECT schema_name, table_name, 'TABLE_CREATION', list_unique([s.name FOR s IN column_specs] || ['dw_run_timestamp'])::INT, NULL
FROM declared WHERE accepted AND NOT target_exists
UNION ALL
SELECT schema_name, table_name, 'WATERMARK_SYNC', NULL, start FROM declared WHERE accepted AND stored_cursor IS NULL
