WITH offers AS (
    SELECT schema_name, table_name, marking_column, max(marker) AS marker, TIMESTAMP '2025-04-15 02:00:00' AS run_at
    FROM source_markers JOIN catalog_tables USING (schema_name, table_name)
    WHERE marker < TIMESTAMP '2025-03-20' GROUP BY ALL
)
SELECT if(w.table_name IS NULL, schema_name, source_system) AS source_system, table_name, schema_name,
       if(w.table_name IS NULL, o.marking_column, w.marking_column) AS marking_column,
       greatest(highest_watermark, marker) AS highest_watermark, greatest(dw_run_timestamp, run_at) AS dw_run_timestamp
FROM watermark_logs w FULL JOIN offers o USING (schema_name, table_name)
