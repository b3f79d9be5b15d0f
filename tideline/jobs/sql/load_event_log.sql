SELECT d.job_id AS partition_id, TIMESTAMP '2025-05-01 02:00:00' AS logged_at,
       if(max(unfit_columns) != '', 'FAILED', 'SUCCESS') AS status, count(record_position) AS records_received,
       count(*) FILTER (unfit_columns != '') AS records_rejected, records_received - records_rejected AS records_written,
       if(status = 'FAILED', 'DataValidationError', NULL) AS error_type,
       format('{} of {} records do not fit, for example in {}',
              records_rejected, records_received, nullif(max(unfit_columns), '')) AS error_message
FROM downloads d LEFT JOIN opportunities USING (response_id) WHERE d.is_latest GROUP BY 1
