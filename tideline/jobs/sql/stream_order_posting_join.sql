SELECT order_id, order_created_at, posting_id, posted_at, amount_doc
FROM (SELECT DISTINCT order_id, created_at AS order_created_at FROM ops_orders)
LEFT JOIN erp_revenue_postings
    ON order_ref = order_id AND created_at BETWEEN order_created_at AND order_created_at + INTERVAL 7 DAY
