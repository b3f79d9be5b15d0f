WITH due AS (
    SELECT * EXCLUDE (internal_note, dw_run_timestamp) FROM ops_customers
    WHERE updated_at <= (SELECT max(updated_at) FROM dw_customers)
), loaded AS (
    SELECT * EXCLUDE (dw_run_timestamp) FROM dw_customers
), unmatched AS (
    (FROM due EXCEPT ALL FROM loaded) UNION ALL (FROM loaded EXCEPT ALL FROM due)
)
SELECT marker_date, count(*) FILTER (at_source) AS source_rows, count(*) FILTER (NOT at_source) AS target_rows,
       sum(if(at_source, credit_limit_usd, 0)) AS source_credit, sum(if(at_source, 0, credit_limit_usd)) AS target_credit,
       marker_date NOT IN (SELECT updated_at::DATE FROM unmatched) AS same_content
FROM (SELECT *, updated_at::DATE AS marker_date, true AS at_source FROM due UNION ALL SELECT *, updated_at::DATE, false FROM loaded)
GROUP BY 1
