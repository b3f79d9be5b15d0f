SELECT schema_name, table_name, c.marking_column, coalesce(t.row_count, 0) AS loaded_rows, t.marker AS loaded_until,
       w.highest_watermark AS stored_cursor,
       coalesce(w.highest_watermark, t.marker, TIMESTAMP '1970-01-01') AS start
FROM catalog_tables c
LEFT JOIN watermark_logs w USING (schema_name, table_name)
LEFT JOIN (SELECT schema_name, table_name, count(*) AS row_count, max(marker) AS marker FROM target_markers GROUP BY ALL) t
    USING (schema_name, table_name)
