SELECT schema_name, table_name, marking_column, start AS highest_watermark, egress_volume, load_mode FROM backlog
