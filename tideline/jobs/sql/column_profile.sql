WITH cells AS (
    SELECT 'erp' AS schema_name, 'fx_rates' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_fx_rates) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp', 'revenue_postings', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_revenue_postings) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'ops', 'customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ops_customers) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'ops', 'order_status_history', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ops_order_status_history) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'ops', 'orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ops_orders) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT schema_name, table_name, name AS column_name, count(holders) AS row_count, count(holders) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, coalesce(max(holders), 0) AS top_count,
       max(length(cell)) FILTER (type LIKE '%CHAR%')::INT AS max_length
FROM (SELECT schema_name, table_name, unnest(column_specs, recursive := true) FROM catalog_tables)
LEFT JOIN (SELECT *, count(cell) OVER (PARTITION BY table_name, name, cell) AS holders FROM cells)
    USING (schema_name, table_name, name)
WHERE schema_name IN ('erp', 'ops') GROUP BY ALL
