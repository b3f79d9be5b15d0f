SELECT table_name, dw_run_timestamp, count(*) AS rows_loaded, min(marker) AS first_marker, max(marker) AS last_marker,
       (sum(count(*)) OVER runs)::BIGINT AS total_rows, max(max(marker)) OVER runs AS cursor_after,
       lag(dw_run_timestamp) OVER runs AS previous_run,
       coalesce(previous_run + INTERVAL 36 HOUR < dw_run_timestamp, false) AS after_gap
FROM target_markers GROUP BY 1, 2 WINDOW runs AS (PARTITION BY table_name ORDER BY dw_run_timestamp)
