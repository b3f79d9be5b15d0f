WITH trials AS (SELECT unnest(['2025-02-01', '2025-02-24', '2025-04-01'])::TIMESTAMP AS as_of, * FROM dw_customers)
SELECT *, EXISTS (
    SELECT 1 FROM dw_customers c WHERE c.customer_id = t.customer_id AND c.updated_at > t.updated_at AND c.updated_at <= as_of
) AS was_stale
FROM (
    FROM trials WHERE dw_run_timestamp <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, customer_id ORDER BY updated_at DESC) = 1
) t
