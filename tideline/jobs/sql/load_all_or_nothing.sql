WITH keyed AS (
    SELECT 'orders_narrow' AS load_name, order_id::VARCHAR AS key, created_at AS marker, true AS at_source FROM ops_orders
    UNION ALL SELECT unnest(['orders_wide', 'orders_replay']), (order_id, updated_at)::VARCHAR, created_at, true FROM ops_orders
    UNION ALL SELECT 'orders_replay', (order_id, updated_at)::VARCHAR, created_at, false FROM dw_orders
    UNION ALL SELECT 'rates_narrow', (from_currency, to_currency, updated_at)::VARCHAR, updated_at, true FROM erp_fx_rates
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY load_name, key) AS holders FROM keyed
    WHERE marker > TIMESTAMP '1970-01-01' OR NOT at_source
)
SELECT load_name, count(*) FILTER (at_source) AS pending_rows, count(*) FILTER (at_source AND holders > 1) AS offending_rows,
       if(offending_rows > 0, 'REFUSED', 'COMMITTED') AS outcome,
       count(key) - if(offending_rows > 0, pending_rows, 0) AS target_rows,
       coalesce(if(offending_rows = 0, max(marker) FILTER (at_source), NULL), TIMESTAMP '1970-01-01') AS cursor_after
FROM (SELECT unnest(['orders_narrow', 'orders_wide', 'orders_replay', 'rates_narrow']) AS load_name)
LEFT JOIN counted USING (load_name)
GROUP BY 1
