SELECT schema_name AS source_system, table_name, schema_name, marking_column,
       max(marker) AS highest_watermark, max(dw_run_timestamp) AS dw_run_timestamp
FROM target_markers JOIN catalog_tables USING (schema_name, table_name) GROUP BY ALL
