SELECT query_id, len(visited)::INT AS page_number, record_position, typed.*, modified_at
FROM accounts JOIN page_walk USING (response_id)
WHERE query_id IN (SELECT query_id FROM page_walk WHERE done)
  AND modified_at > (SELECT start FROM starting_cursors WHERE schema_name = 'crm' AND table_name = 'account')
