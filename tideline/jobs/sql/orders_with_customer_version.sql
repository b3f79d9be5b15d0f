SELECT order_id, o.customer_id, o.created_at, c.updated_at AS customer_updated_at, segment, region, credit_limit_usd, is_active,
       CASE WHEN c.updated_at IS NOT NULL THEN 'MATCHED'
            WHEN o.customer_id IN (SELECT customer_id FROM ops_customers) THEN 'BEFORE_FIRST_VERSION'
            ELSE 'UNKNOWN_CUSTOMER' END AS match_status
FROM current_orders o ASOF LEFT JOIN ops_customers c ON o.customer_id = c.customer_id AND o.created_at >= c.updated_at
