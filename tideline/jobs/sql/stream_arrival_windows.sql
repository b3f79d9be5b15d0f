SELECT split_part(source_event_id, '-', 1) AS feed, date_trunc('hour', occurred_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (recorded_at > occurred_at + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (recorded_at < occurred_at) AS negative_lag_rows,
       max(epoch_us(recorded_at) - epoch_us(occurred_at)) AS max_lag_micros
FROM ops_order_status_history GROUP BY 1, 2
