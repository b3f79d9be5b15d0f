SELECT job_id
FROM (SELECT job_id, min(file_number) AS end_number FROM crm_export_files WHERE http_status = 400 GROUP BY 1)
LEFT JOIN (SELECT job_id, list(DISTINCT file_number) AS numbers FROM downloads GROUP BY 1) USING (job_id)
WHERE list_sort(coalesce(numbers, [])) = range(end_number)
