-- Per run: known pages without a usable response.
WITH flagged AS (
  SELECT *, coalesce(status = 200
           AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
           AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY', false) AS usable
  FROM api_pages),
known AS (
  SELECT run_id, endpoint, page FROM flagged
  UNION SELECT run_id, endpoint, 1 FROM flagged
  UNION SELECT run_id, endpoint,
               TRY_CAST(nullif(regexp_extract(CASE WHEN usable THEN json_extract_string(body, '$.next') END, '\?page=([0-9]+)$', 1), '') AS INTEGER)
  FROM flagged)
SELECT k.run_id, k.endpoint, k.page, 'https://archive.example/api/' || k.endpoint || '/?page=' || k.page AS request_url,
       count(f.fetch_id) AS n_attempts, arg_max(f.status, (f.fetched_at, f.fetch_id)) AS last_status
FROM known k LEFT JOIN flagged f USING (run_id, endpoint, page)
WHERE k.page IS NOT NULL
GROUP BY k.run_id, k.endpoint, k.page
HAVING NOT coalesce(bool_or(f.usable), false)
