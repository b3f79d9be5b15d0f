SELECT d.job_id, d.file_number, count(record_position) AS records_received,
       if(count(DISTINCT (typed.id, typed.lastmodifieddate)) FILTER (unfit_columns = '') = records_received,
          'SUCCESS', 'FAILED') AS status,
       if(status = 'SUCCESS', records_received, 0) AS records_written,
       if(status = 'SUCCESS', coalesce(sum(typed.amount), 0), 0) AS amount_written
FROM downloads d LEFT JOIN opportunities USING (response_id) WHERE d.is_latest GROUP BY 1, 2
