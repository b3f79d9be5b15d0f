SELECT query_id, request_url, response_id, coalesce((page -> 'done')::VARCHAR = 'true', false) AS done,
       page ->> 'nextRecordsUrl' AS next_url, json_extract(page, '$.records[*]') AS records,
       if(json_type(page, 'totalSize') LIKE '%BIGINT', try_cast(page ->> 'totalSize' AS BIGINT), NULL) AS total_size
FROM (SELECT *, try_cast(body AS JSON) AS page FROM crm_query_pages WHERE http_status = 200)
WHERE json_type(page, '$.records') = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY query_id, request_url ORDER BY response_id DESC) = 1
