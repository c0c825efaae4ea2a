-- Records of the latest complete crawl run of each endpoint.
WITH RECURSIVE usable AS (SELECT * FROM api_pages
  WHERE status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'),
pages AS (
  SELECT run_id, page,
         arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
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
runs AS (SELECT run_id, min(endpoint) AS endpoint FROM api_pages GROUP BY run_id),
ends AS (SELECT run_id, max(fetched_at) AS ended FROM api_pages GROUP BY run_id),
latest AS (SELECT r.endpoint, arg_max(r.run_id, (e.ended, r.run_id)) AS run_id
           FROM runs r JOIN per_run p USING (run_id) JOIN ends e USING (run_id) WHERE p.complete GROUP BY r.endpoint),
recs AS (
  SELECT l.endpoint, l.run_id, unnest(json_extract(u.body, '$.results[*]')) AS rec
  FROM latest l JOIN visited v USING (run_id) JOIN nodes n USING (run_id, page) JOIN usable u ON u.fetch_id = n.fetch_id)
SELECT endpoint, run_id, rec->>'url' AS url, rec->>'name' AS name,
       CASE WHEN json_type(rec, '$.films') = 'ARRAY' THEN json_extract_string(rec, '$.films[*]') END AS films,
       rec->>'created' AS created, rec->>'edited' AS edited
FROM recs
