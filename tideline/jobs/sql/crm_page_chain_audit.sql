SELECT q.query_id,
       CASE WHEN bool_or(w.done) THEN 'COMPLETE' WHEN bool_or(list_contains(visited, w.next_url)) THEN 'LOOP'
            ELSE 'BROKEN' END AS outcome,
       count(visited) AS pages_visited, sum(if(visited IS NULL, 0, len(records)))::BIGINT AS records_visited,
       count(response_id) - count(visited) AS stray_pages, max(total_size) FILTER (len(visited) = 1) AS total_size
FROM (SELECT DISTINCT query_id FROM crm_query_pages) q
LEFT JOIN query_pages USING (query_id) LEFT JOIN page_walk w USING (response_id)
GROUP BY 1
