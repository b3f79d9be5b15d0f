SELECT * FROM erp_revenue_postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY posted_at DESC) = 1
