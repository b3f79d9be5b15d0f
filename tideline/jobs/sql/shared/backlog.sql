SELECT c.*, count(marker) AS source_rows, count(marker) FILTER (marker > start) AS egress_volume,
       CASE WHEN egress_volume = 0 THEN 'SKIP' WHEN egress_volume > 200000 THEN 'BULK' ELSE 'INCREMENTAL' END AS load_mode,
       if(egress_volume = 0, start, greatest(max(marker), loaded_until)) AS cursor_after
FROM starting_cursors c LEFT JOIN source_markers USING (schema_name, table_name)
WHERE schema_name IN ('erp', 'ops')
GROUP BY schema_name, table_name, marking_column, loaded_rows, loaded_until, stored_cursor, start
