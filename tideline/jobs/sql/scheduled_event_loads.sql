WITH reached AS (
    SELECT run_at, coalesce(max(recorded_at), TIMESTAMP '1970-01-01') AS cursor_after, count(recorded_at) AS target_rows
    FROM (SELECT unnest(['2025-02-01 02:00', '2025-03-01 02:00', '2025-04-08 14:00', '2025-04-09 02:00', '2025-05-01 02:00'])::TIMESTAMP AS run_at)
    LEFT JOIN ops_order_status_history ON recorded_at <= run_at AND recorded_at > TIMESTAMP '1970-01-01'
    GROUP BY 1
), runs AS (
    SELECT *, lag(cursor_after, 1, TIMESTAMP '1970-01-01') OVER (ORDER BY run_at) AS cursor_before FROM reached
)
SELECT run_at, cursor_before, count(recorded_at) AS rows_loaded, count(*) FILTER (occurred_at <= cursor_before) AS backdated_rows,
       CASE WHEN rows_loaded = 0 THEN 'SKIP' WHEN rows_loaded > 200000 THEN 'BULK' ELSE 'INCREMENTAL' END AS load_mode,
       cursor_after, target_rows
FROM runs LEFT JOIN ops_order_status_history ON recorded_at > cursor_before AND recorded_at <= run_at
GROUP BY run_at, cursor_before, cursor_after, target_rows
