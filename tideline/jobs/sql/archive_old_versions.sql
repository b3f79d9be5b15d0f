SELECT *, if(lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) <= TIMESTAMP '2025-03-01',
             'ARCHIVE', 'LIVE') AS stored_in
FROM dw_customers
