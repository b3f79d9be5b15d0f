SELECT table_name, marker::DATE AS marker_date, count(*) AS row_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_delay_micros,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_micros,
       max(delay) AS max_delay_micros, count(*) FILTER (delay > 86400000000) AS overdue_rows
FROM (SELECT *, epoch_us(dw_run_timestamp) - epoch_us(marker) AS delay FROM target_markers) GROUP BY 1, 2
