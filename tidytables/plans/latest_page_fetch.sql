-- Per run and page: the latest response, whether it is usable, and the number of fetches.
WITH flagged AS (
  SELECT *, coalesce(status = 200
           AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
           AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY', false) AS usable
  FROM api_pages)
SELECT run_id, page,
       arg_max(endpoint, (fetched_at, fetch_id)) AS endpoint,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       arg_max(status, (fetched_at, fetch_id)) AS status,
       arg_max(fetched_at, (fetched_at, fetch_id)) AS fetched_at,
       arg_max(usable, (fetched_at, fetch_id)) AS usable,
       count(*) AS n_fetches
FROM flagged GROUP BY run_id, page
