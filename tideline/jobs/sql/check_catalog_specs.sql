SELECT * FROM (
    SELECT schema_name, table_name, unnest([
        if(NOT list_contains(names, c.marking_column), 'MARKER_UNDECLARED', NULL),
        if(list_contains(nullable_names, c.marking_column), 'MARKER_NULLABLE', NULL),
        if(len(primary_keys) = 0, 'NO_KEY', NULL),
        if(NOT list_has_all(names, primary_keys), 'KEY_UNDECLARED', NULL),
        if(list_unique(names) < list_count(names), 'REPEATED_COLUMN', NULL),
        if(list_contains(names, 'dw_run_timestamp'), 'STAMP_DECLARED', NULL),
        if(w.marking_column != c.marking_column, 'MARKER_CHANGED', NULL)
    ]) AS problem
    FROM (
        SELECT *, [s.name FOR s IN column_specs] AS names,
               [s.name FOR s IN column_specs IF lower(coalesce(s.nullability, '')) NOT IN ('no', 'false')] AS nullable_names
        FROM catalog_tables
    ) c LEFT JOIN watermark_logs w USING (schema_name, table_name)
) WHERE problem IS NOT NULL
