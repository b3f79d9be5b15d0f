SELECT date_trunc('week', occurred_at)::DATE AS week_start, new_status, count(*) AS event_count,
       count(sla_due_at) AS with_deadline, count(*) FILTER (occurred_at > sla_due_at) AS missed_deadline,
       sum(wait)::DOUBLE / count(wait) / 1e6 AS mean_wait_seconds, max(wait) / 1e6 AS max_wait_seconds
FROM (
    SELECT *, epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER chain) AS wait
    FROM first_deliveries WINDOW chain AS (PARTITION BY order_id ORDER BY occurred_at, order_status_event_id)
) GROUP BY 1, 2
