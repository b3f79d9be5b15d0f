SELECT table_name, count(DISTINCT stamp) FILTER (undone) AS runs_undone, count(*) FILTER (undone) AS rows_removed,
       count(*) FILTER (NOT undone) AS rows_kept,
       coalesce(max(marker) FILTER (NOT undone), TIMESTAMP '1970-01-01') AS highest_watermark,
       max(stamp) FILTER (NOT undone) AS dw_run_timestamp
FROM (SELECT unnest(['orders', 'customers']) AS table_name)
LEFT JOIN (SELECT *, dw_run_timestamp AS stamp, stamp >= TIMESTAMP '2025-03-15' AS undone FROM target_markers) USING (table_name)
GROUP BY 1
