WITH declared AS (
    SELECT * EXCLUDE (internal_note, dw_run_timestamp) FROM ops_customers
), due AS (
    FROM declared WHERE updated_at <= (SELECT max(updated_at) FROM dw_customers)
), loaded AS (
    SELECT * EXCLUDE (dw_run_timestamp) FROM dw_customers
), sides AS (
    SELECT *, false AS at_source FROM dw_customers
    UNION ALL SELECT *, TIMESTAMP '2025-05-01 02:00:00', true FROM declared
)
SELECT * EXCLUDE (at_source) FROM sides
WHERE at_source = (
    updated_at::DATE IN (SELECT updated_at::DATE FROM ((FROM due EXCEPT FROM loaded) UNION (FROM loaded EXCEPT FROM due)))
    AND updated_at <= (SELECT start FROM starting_cursors WHERE schema_name = 'ops' AND table_name = 'customers')
)
