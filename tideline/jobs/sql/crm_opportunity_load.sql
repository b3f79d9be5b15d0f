SELECT typed.*, TIMESTAMP '2025-05-01 02:00:00' AS dw_run_timestamp
FROM opportunities JOIN whole_jobs USING (job_id)
WHERE is_latest AND unfit_columns = ''
  AND created_at > (SELECT start FROM starting_cursors WHERE schema_name = 'crm' AND table_name = 'opportunity')
QUALIFY row_number() OVER (PARTITION BY typed.id, typed.lastmodifieddate ORDER BY response_id DESC, record_position DESC) = 1
