WITH states AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (customer_id, created_at, updated_at, dw_run_timestamp))) AS state FROM dw_customers
), flagged AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY updated_at) AS opens FROM states
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY updated_at) AS stretch FROM flagged
), openers AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, stretch) AS length FROM numbered QUALIFY opens
)
SELECT * EXCLUDE (created_at, updated_at, dw_run_timestamp, state, opens, stretch, length), updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current,
       length AS versions
FROM openers
