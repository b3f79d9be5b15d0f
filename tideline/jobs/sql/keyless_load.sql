SELECT *, TIMESTAMP '2025-05-01 02:00:00' + to_days((l_shipdate > TIMESTAMP '1998-01-01')::INT) AS dw_run_timestamp
FROM lineitem WHERE l_shipdate > TIMESTAMP '1970-01-01'
