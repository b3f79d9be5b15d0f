WITH slices AS (
    SELECT unnest(range(TIMESTAMP '2025-04-01', max(recorded_at), INTERVAL 6 HOUR)) AS start FROM ops_order_status_history
)
SELECT row_number() OVER (ORDER BY start) AS partition_id, 'order_status_history' AS object_name,
       'recorded_at' AS partition_field, start AS partition_start, start + INTERVAL 6 HOUR AS partition_end,
       count(recorded_at) AS expected_records
FROM slices LEFT JOIN ops_order_status_history ON recorded_at > start AND recorded_at <= start + INTERVAL 6 HOUR
GROUP BY start
