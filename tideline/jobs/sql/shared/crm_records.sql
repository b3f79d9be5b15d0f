SELECT table_name, response_id, is_latest, record_position,
       map(list(name), list(text)) AS texts, map(list(name), list(value)) AS v,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (NOT fits), '') AS unfit_columns,
       max(instant) FILTER (name = 'LastModifiedDate') AS modified_at,
       max(instant) FILTER (name = 'CreatedDate') AS created_at
FROM crm_values GROUP BY ALL
