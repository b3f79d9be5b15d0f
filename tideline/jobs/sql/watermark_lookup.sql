SELECT schema_name, table_name, marking_column, stored_cursor IS NOT NULL AS has_cursor, stored_cursor AS highest_watermark
FROM starting_cursors
