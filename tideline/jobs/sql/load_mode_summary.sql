SELECT schema_name, count(*) AS total_tables, count(*) FILTER (load_mode = 'SKIP') AS skip_tables,
       count(*) FILTER (load_mode = 'INCREMENTAL') AS incremental_tables,
       count(*) FILTER (load_mode = 'BULK') AS bulk_tables, sum(egress_volume)::BIGINT AS pending_rows
FROM backlog GROUP BY 1
