SELECT schema_name, table_name, marking_column, start AS highest_watermark, egress_volume FROM backlog
