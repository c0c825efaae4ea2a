-- Every cell of a declared column that breaks the film contract by itself.
WITH cells AS (SELECT DISTINCT * FROM submission_rows),
long AS (
  SELECT submission_id, row_index, 'name' AS column_name, name AS value FROM cells
  UNION ALL SELECT submission_id, row_index, 'lead_actor', lead_actor FROM cells
  UNION ALL SELECT submission_id, row_index, 'rating', rating FROM cells),
judged AS (
  SELECT *, CASE WHEN value IS NULL OR value = '' THEN 'not_null'
                 WHEN column_name <> 'rating' THEN NULL
                 WHEN NOT regexp_matches(value, '^[+-]?[0-9]+$') THEN 'dtype'
                 WHEN regexp_matches(value, '^-0*[1-9]') THEN 'ge'
                 WHEN regexp_matches(value, '^[+]?0*([2-9][0-9]|1[1-9]|[1-9][0-9]{2,})') THEN 'le' END AS check_name
  FROM long)
SELECT j.submission_id, j.row_index, j.column_name, j.check_name, j.value
FROM judged j JOIN submission_log l USING (submission_id)
WHERE j.check_name IS NOT NULL AND list_contains(l.header, j.column_name)
