WITH batch AS (
    SELECT 'orders' AS check_name, [order_id::VARCHAR] AS key FROM ops_orders WHERE updated_at > TIMESTAMP '2025-03-25'
    UNION ALL
    SELECT 'customers', [customer_id::VARCHAR, updated_at::VARCHAR] FROM ops_customers WHERE updated_at > TIMESTAMP '2025-03-25'
    UNION ALL SELECT 'postings', [posting_id::VARCHAR] FROM erp_revenue_postings
    UNION ALL SELECT 'accounts', [texts['Id'], texts['LastModifiedDate']] FROM accounts
), loaded AS (
    SELECT 'orders' AS check_name, [order_id::VARCHAR] AS key, true AS taken FROM dw_orders
    UNION SELECT 'customers', [customer_id::VARCHAR, updated_at::VARCHAR], true FROM dw_customers
), judged AS (
    SELECT *, list_count(key) = len(key) AS whole, row_number() OVER (PARTITION BY check_name, key) AS nth
    FROM batch LEFT JOIN loaded USING (check_name, key)
)
SELECT check_name, count(key) AS batch_rows, count(*) FILTER (NOT whole) AS null_key_rows,
       count(*) FILTER (whole AND nth = 2) AS repeated_keys, count(*) FILTER (whole AND nth > 1) AS surplus_rows,
       count(*) FILTER (taken AND nth = 1) AS keys_in_target, null_key_rows + repeated_keys + keys_in_target = 0 AS passed
FROM (SELECT unnest(['orders', 'customers', 'postings', 'accounts']) AS check_name) LEFT JOIN judged USING (check_name)
GROUP BY 1
