SELECT job_id, count(*) AS calls, count(*) FILTER (http_status = 429) AS throttled_calls, count(lines) AS export_files,
       sum(greatest(len(lines) - 1, 0))::BIGINT AS records_count, min(file_number) FILTER (http_status = 400) AS end_number,
       CASE WHEN NOT bool_or(job_state = 'JobComplete') THEN 'UNFINISHED' WHEN end_number IS NULL THEN 'NO_END'
            WHEN job_id IN (FROM whole_jobs) THEN 'WHOLE' ELSE 'GAPS' END AS verdict
FROM (SELECT DISTINCT * FROM crm_export_files)
LEFT JOIN (SELECT response_id, lines FROM downloads WHERE is_latest) USING (response_id)
GROUP BY 1
