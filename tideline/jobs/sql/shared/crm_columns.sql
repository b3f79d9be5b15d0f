SELECT table_name, generate_subscripts(column_specs, 1) AS place, unnest(column_specs, recursive := true)
FROM catalog_tables WHERE schema_name = 'crm'
