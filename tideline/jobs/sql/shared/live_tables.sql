SELECT schema_name, table_name, coalesce(bool_or(side = 'source'), false) AS source_exists,
       coalesce(bool_or(side = 'target'), false) AS target_exists
FROM catalog_tables
LEFT JOIN (SELECT side, table_schema AS schema_name, table_name FROM live_columns) USING (schema_name, table_name)
GROUP BY ALL
