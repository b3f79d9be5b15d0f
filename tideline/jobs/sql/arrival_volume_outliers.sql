WITH arrivals AS (
    SELECT date_trunc('hour', recorded_at) AS hour_start, count(*) AS arrived
    FROM ops_order_status_history WHERE recorded_at > TIMESTAMP '1970-01-01' GROUP BY 1
), hourly AS (
    SELECT hour_start, coalesce(arrived, 0) AS row_count,
           median(row_count) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual_count
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM arrivals)
    LEFT JOIN arrivals USING (hour_start)
)
SELECT *, median(abs(row_count - usual_count)) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual_deviation,
       CASE WHEN abs(row_count - usual_count) <= 5 * greatest(usual_deviation, 1) THEN 'NORMAL'
            WHEN row_count > usual_count THEN 'HIGH' ELSE 'LOW' END AS verdict
FROM hourly
