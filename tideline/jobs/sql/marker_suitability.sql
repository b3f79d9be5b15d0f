WITH candidates AS (
    SELECT unnest(['occurred_at', 'recorded_at']) AS column_name, order_status_event_id AS id,
           epoch_us(unnest([occurred_at, recorded_at])) AS micros
    FROM ops_order_status_history
    UNION ALL
    SELECT unnest(['posted_at', 'created_at']), posting_id, epoch_us(unnest([posted_at, created_at])) FROM erp_revenue_postings
), judged AS (
    SELECT *, if(micros > 0, count(*) OVER (PARTITION BY column_name, micros), 0) AS tie,
           if(micros > 0, max(micros) OVER smaller_ids - micros, 0) AS shortfall
    FROM candidates
    WINDOW smaller_ids AS (PARTITION BY column_name ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT table_name, column_name, count(*) FILTER (micros <= 0) AS never_loaded_rows, count(*) FILTER (tie > 1) AS tied_rows,
       coalesce(max(tie), 0) AS largest_tie, count(*) FILTER (shortfall > 0) AS backward_rows,
       greatest(max(shortfall), 0) AS max_backward_micros
FROM (VALUES ('order_status_history', 'occurred_at'), ('order_status_history', 'recorded_at'),
             ('revenue_postings', 'posted_at'), ('revenue_postings', 'created_at')) names (table_name, column_name)
LEFT JOIN judged USING (column_name) GROUP BY ALL
