WITH RECURSIVE descent AS (
    SELECT posting_id, if(reverses_posting_id IS NULL, 'ROOTED', 'DANGLING') AS outcome, posting_id AS root, 0 AS depth
    FROM current_postings
    WHERE reverses_posting_id IS NULL OR reverses_posting_id NOT IN (SELECT posting_id FROM current_postings)
    UNION ALL
    SELECT p.posting_id, outcome, root, depth + 1 FROM descent d JOIN current_postings p ON p.reverses_posting_id = d.posting_id
)
SELECT posting_id, coalesce(outcome, 'CYCLE') AS outcome, root AS root_posting_id, depth
FROM current_postings LEFT JOIN descent USING (posting_id)
