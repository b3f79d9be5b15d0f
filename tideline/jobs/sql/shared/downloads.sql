SELECT *, response_id = max(response_id) OVER (PARTITION BY job_id, file_number) AS is_latest,
       regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines
FROM (SELECT DISTINCT * FROM crm_export_files)
WHERE http_status = 200 AND job_state = 'JobComplete' AND body IS NOT NULL
