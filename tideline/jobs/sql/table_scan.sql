SELECT * FROM ops_customers
