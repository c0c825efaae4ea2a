-- Per submission and column in its header: the type a reader would infer from its cells.
WITH names AS (SELECT submission_id, unnest(list_distinct(list_filter(header, lambda n: n <> ''))) AS column_name FROM submission_log),
rows AS (SELECT DISTINCT * FROM submission_rows),
cells AS (
  SELECT n.submission_id, n.column_name,
         nullif(CASE lower(n.column_name) WHEN 'name' THEN r.name WHEN 'lead_actor' THEN r.lead_actor WHEN 'rating' THEN r.rating ELSE r.extra END, '') AS cell
  FROM names n LEFT JOIN rows r USING (submission_id))
SELECT submission_id, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count(*) FILTER (WHERE regexp_matches(cell, '^[+-]?[0-9]+$') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN count(cell) = count(*) FILTER (WHERE regexp_matches(cell, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY submission_id, column_name
