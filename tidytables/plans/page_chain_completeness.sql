-- Per run: pages visited from page 1 along next links, their records, and completeness.
WITH RECURSIVE usable AS (SELECT * FROM api_pages
  WHERE status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'),
pages AS (
  SELECT run_id, page,
         arg_max(json_extract_string(body, '$.next'), (fetched_at, fetch_id)) AS next,
         arg_max(json_array_length(body, '$.results'), (fetched_at, fetch_id)) AS n_records,
         arg_max(TRY_CAST(json_extract(body, '$.count') AS BIGINT), (fetched_at, fetch_id)) AS declared_count
  FROM usable GROUP BY run_id, page),
nodes AS (SELECT *, TRY_CAST(nullif(regexp_extract(next, '\?page=([0-9]+)$', 1), '') AS INTEGER) AS next_page FROM pages),
walk(run_id, page, path) AS (
  SELECT run_id, page, [page] FROM nodes WHERE page = 1
  UNION ALL
  SELECT w.run_id, n.page, list_append(w.path, n.page)
  FROM walk w
  JOIN nodes c ON c.run_id = w.run_id AND c.page = w.page
  JOIN nodes n ON n.run_id = w.run_id AND n.page = c.next_page
  WHERE NOT list_contains(w.path, n.page)),
visited AS (SELECT DISTINCT run_id, page FROM walk),
per_run AS (
  SELECT v.run_id, count(*) AS pages_visited, sum(n.n_records) AS records, bool_or(n.next IS NULL) AS complete
  FROM visited v JOIN nodes n USING (run_id, page) GROUP BY v.run_id),
runs AS (SELECT run_id, min(endpoint) AS endpoint FROM api_pages GROUP BY run_id)
SELECT r.run_id, r.endpoint, coalesce(p.pages_visited, 0) AS pages_visited, coalesce(p.records, 0) AS records,
       coalesce(p.complete, false) AS complete, f.declared_count
FROM runs r LEFT JOIN per_run p USING (run_id)
LEFT JOIN (SELECT run_id, declared_count FROM nodes WHERE page = 1) f USING (run_id)
