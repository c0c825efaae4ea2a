-- Per run and field of an endpoint's records: how many records have which JSON type.
WITH flagged AS (
  SELECT *, coalesce(status = 200
           AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
           AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY', false) AS usable
  FROM api_pages),
listed AS (
  SELECT run_id, endpoint, unnest(json_extract(body, '$.results[*]')) AS rec
  FROM flagged WHERE usable),
recs AS (SELECT * FROM listed WHERE json_type(rec) = 'OBJECT'),
fields AS (SELECT DISTINCT endpoint, unnest(json_keys(rec)) AS field FROM recs),
typed AS (
  SELECT r.run_id, r.endpoint, f.field, json_type(r.rec, '$."' || f.field || '"') AS t
  FROM recs r JOIN fields f USING (endpoint)),
counts AS (
  SELECT run_id, endpoint, field,
         CASE WHEN t IS NULL THEN 'absent' WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('ARRAY', 'OBJECT', 'BOOLEAN', 'NULL') THEN lower(t)
              ELSE 'number' END AS json_type, count(*) AS n_records
  FROM typed GROUP BY ALL),
starts AS (SELECT run_id, endpoint, min(fetched_at) AS started FROM api_pages GROUP BY ALL)
SELECT run_id, endpoint, field, json_type, n_records,
       row_number() OVER (PARTITION BY endpoint, field, json_type ORDER BY started, run_id) = 1 AS is_new
FROM counts JOIN starts USING (run_id, endpoint)
