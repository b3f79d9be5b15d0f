SELECT schema_name, table_name, NOT target_exists AS target_created, start AS cursor_before, egress_volume, load_mode,
       loaded_rows + egress_volume AS target_rows, cursor_after
FROM backlog JOIN live_tables USING (schema_name, table_name)
