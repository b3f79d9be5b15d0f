SELECT relation, missing_id, count(*) AS child_rows, min(seen) AS first_seen
FROM (
    SELECT 'order_customer', customer_id, created_at FROM ops_orders ANTI JOIN ops_customers USING (customer_id)
    UNION ALL
    SELECT 'event_order', order_id, recorded_at FROM ops_order_status_history ANTI JOIN ops_orders USING (order_id)
    UNION ALL
    SELECT 'posting_order', order_ref, created_at FROM erp_revenue_postings WHERE order_ref NOT IN (SELECT order_id FROM ops_orders)
    UNION ALL
    SELECT 'posting_reversal', reverses_posting_id, created_at FROM erp_revenue_postings
    WHERE reverses_posting_id NOT IN (SELECT posting_id FROM erp_revenue_postings)
    UNION ALL
    SELECT 'warehouse_order_customer', customer_id, created_at FROM dw_orders ANTI JOIN dw_customers USING (customer_id)
) children (relation, missing_id, seen)
WHERE missing_id IS NOT NULL GROUP BY ALL
