WITH sides AS (
    SELECT true AS is_new, currency_code, status, sales_channel, rep_id FROM ops_orders
    WHERE created_at > coalesce(
        (SELECT highest_watermark FROM watermark_logs WHERE schema_name = 'ops' AND table_name = 'orders'), '1970-01-01'
    )
    UNION ALL SELECT false, currency_code, status, sales_channel, rep_id FROM dw_orders
), counted AS (
    SELECT column_name, count(*) FILTER (is_new) AS fresh, count(*) FILTER (NOT is_new) AS known
    FROM sides UNPIVOT INCLUDE NULLS (cell FOR column_name IN (currency_code, status, sales_channel, rep_id))
    GROUP BY column_name, cell
), shifts AS (
    SELECT *, abs(fresh / nullif(sum(fresh) OVER whole, 0) - known / nullif(sum(known) OVER whole, 0)) AS shift
    FROM counted WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, count(*) FILTER (known = 0) AS new_values, count(*) FILTER (fresh = 0) AS vanished_values,
       sum(if(known = 0, fresh, 0))::BIGINT AS new_value_rows, sum(shift) / 2 AS distance
FROM (SELECT unnest(['currency_code', 'status', 'sales_channel', 'rep_id']) AS column_name) LEFT JOIN shifts USING (column_name)
GROUP BY 1
