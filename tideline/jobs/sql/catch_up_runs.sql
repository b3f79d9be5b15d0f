WITH RECURSIVE ties AS (
    SELECT table_name, marker, count(*) AS tied, sum(count(*)) OVER (PARTITION BY table_name ORDER BY marker) AS through,
           ceil(sum(count(*)) OVER (PARTITION BY table_name) / 20) AS budget
    FROM source_markers
    WHERE marker > TIMESTAMP '1970-01-01' AND table_name IN ('customers', 'revenue_postings', 'order_status_history')
    GROUP BY 1, 2
), runs (table_name, run_number, cursor_before, cursor_after, row_count, over_budget, done) AS (
    SELECT DISTINCT table_name, 0, NULL::TIMESTAMP, TIMESTAMP '1970-01-01', 0::BIGINT, false, 0::BIGINT FROM ties
    UNION ALL
    SELECT table_name, run_number + 1, cursor_after, max(marker), max(through) - done, max(through - budget) > done, max(through)
    FROM runs JOIN ties USING (table_name)
    WHERE through > done AND (through <= done + budget OR through - tied = done)
    GROUP BY table_name, run_number, cursor_after, done
)
SELECT * EXCLUDE (done) FROM runs WHERE run_number > 0
