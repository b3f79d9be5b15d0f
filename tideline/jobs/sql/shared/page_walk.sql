SELECT query_id, response_id, done, next_url, [request_url] AS visited FROM query_pages WHERE request_url = '/queryAll'
UNION ALL
SELECT p.query_id, p.response_id, p.done, p.next_url, list_append(w.visited, p.request_url)
FROM page_walk w JOIN query_pages p ON p.query_id = w.query_id AND p.request_url = w.next_url
WHERE NOT w.done AND NOT list_contains(w.visited, p.request_url)
