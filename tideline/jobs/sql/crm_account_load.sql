SELECT typed.*, TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp
FROM accounts JOIN page_walk USING (response_id)
WHERE query_id IN (SELECT query_id FROM page_walk WHERE done) AND unfit_columns = ''
  AND modified_at > (SELECT start FROM starting_cursors WHERE schema_name = 'crm' AND table_name = 'account')
QUALIFY row_number() OVER (PARTITION BY typed.id, typed.lastmodifieddate ORDER BY response_id DESC, record_position DESC) = 1
