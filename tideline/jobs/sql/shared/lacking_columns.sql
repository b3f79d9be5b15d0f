SELECT DISTINCT d.*, (side, schema_name, table_name) IN (SELECT (side, table_schema, table_name) FROM live_columns) AS table_exists
FROM (
    SELECT schema_name, table_name, side, unnest(column_specs).name AS column_name
    FROM (SELECT *, unnest(['source', 'target']) AS side FROM catalog_tables)
) d
WHERE NOT EXISTS (
    SELECT 1 FROM live_columns l
    WHERE l.side = d.side AND l.table_schema = d.schema_name AND l.table_name = d.table_name
      AND if(d.schema_name = 'crm', lower(l.column_name) = lower(d.column_name), l.column_name = d.column_name)
)
