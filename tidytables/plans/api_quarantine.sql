-- Every response that cannot be unpacked, with the first reason that applies.
SELECT fetch_id, endpoint, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
            WHEN NOT coalesce(json_valid(body), false) THEN 'malformed_body'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed_body'
            ELSE 'missing_results' END AS reason
FROM api_pages
WHERE NOT coalesce(status = 200
           AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
           AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY', false)
