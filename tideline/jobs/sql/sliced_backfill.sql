SELECT time_bucket(INTERVAL 7 DAY, created_at - INTERVAL 1 MICROSECOND, TIMESTAMP '2025-01-01') AS partition_start,
       partition_start + INTERVAL 7 DAY AS partition_end, count(*) AS expected_records, count(*) AS records_written,
       sum(amount_company) AS amount_written,
       TIMESTAMP '2025-05-01 02:00:00' + to_hours((row_number() OVER (ORDER BY partition_start) > 3)::INT) AS dw_run_timestamp
FROM erp_revenue_postings
WHERE created_at <= coalesce(
    (SELECT highest_watermark FROM watermark_logs WHERE schema_name = 'erp' AND table_name = 'revenue_postings'), 'infinity'
)
GROUP BY 1
