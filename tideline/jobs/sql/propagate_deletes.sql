SELECT customer_id, count(DISTINCT c.updated_at) AS versions_deleted,
       count(DISTINCT (order_id, o.updated_at)) FILTER (order_id IS NOT NULL) AS order_rows_deleted,
       max(greatest(c.dw_run_timestamp, o.dw_run_timestamp)) AS last_loaded_at
FROM dw_customers c ANTI JOIN ops_customers USING (customer_id) LEFT JOIN dw_orders o USING (customer_id)
GROUP BY 1
