WITH lacking AS (
    SELECT schema_name, table_name,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (side = 'source') AS at_source,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (side = 'target') AS at_target
    FROM lacking_columns GROUP BY ALL
)
SELECT schema_name, table_name,
       source_exists, coalesce(at_source, '') AS source_missing, source_exists AND at_source IS NULL AS source_passed,
       target_exists, coalesce(at_target, '') AS target_missing, target_exists AND at_target IS NULL AS target_passed,
       highest_watermark IS NOT NULL AS has_cursor, highest_watermark
FROM live_tables LEFT JOIN lacking USING (schema_name, table_name) LEFT JOIN watermark_logs USING (schema_name, table_name)
