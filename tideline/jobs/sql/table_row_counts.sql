SELECT schema_name, table_name, source_rows, loaded_rows AS target_rows,
       rank() OVER (ORDER BY source_rows DESC)::INT AS size_rank
FROM backlog
