WITH offers AS (
    SELECT *, coalesce(loaded_until, TIMESTAMP '1970-01-01') AS marker, TIMESTAMP '2025-05-01 02:00:00' AS run_at
    FROM starting_cursors
)
SELECT if(w.table_name IS NULL, schema_name, source_system) AS source_system, table_name, schema_name,
       if(w.table_name IS NULL, o.marking_column, w.marking_column) AS marking_column,
       greatest(highest_watermark, marker) AS highest_watermark, greatest(dw_run_timestamp, run_at) AS dw_run_timestamp
FROM watermark_logs w FULL JOIN offers o USING (schema_name, table_name)
