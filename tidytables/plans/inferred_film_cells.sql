-- Cells of every stored film file, typed by what all cells of their column in that file look like.
WITH cells AS (SELECT DISTINCT * FROM submission_rows),
stats AS (
  SELECT submission_id,
         count(*) AS n_rows,
         count(*) FILTER (WHERE name IS NULL OR name = '') AS null_name,
         count(*) FILTER (WHERE lead_actor IS NULL OR lead_actor = '') AS null_lead_actor,
         count(*) FILTER (WHERE rating IS NULL OR rating = '') AS null_rating,
         count(*) FILTER (WHERE rating <> '' AND NOT regexp_matches(rating, '^[+-]?[0-9]+$')) AS bad_rating,
         count(*) FILTER (WHERE regexp_matches(rating, '^[+-]?[0-9]+$') AND TRY_CAST(rating AS DOUBLE) < 0) AS below,
         count(*) FILTER (WHERE regexp_matches(rating, '^[+-]?[0-9]+$') AND TRY_CAST(rating AS DOUBLE) > 10) AS above
  FROM cells GROUP BY submission_id),
subs AS (
  SELECT l.submission_id, l.file_name, l.submitted_at, l.header,
         coalesce(s.n_rows, 0) AS n_rows,
         coalesce(s.null_name, 0) AS null_name, coalesce(s.null_lead_actor, 0) AS null_lead_actor,
         coalesce(s.null_rating, 0) AS null_rating, coalesce(s.bad_rating, 0) AS bad_rating,
         coalesce(s.below, 0) AS below, coalesce(s.above, 0) AS above,
         list_contains(l.header, 'name') AS has_name, list_contains(l.header, 'lead_actor') AS has_lead_actor,
         list_contains(l.header, 'rating') AS has_rating
  FROM submission_log l LEFT JOIN stats s USING (submission_id)),
report AS (
  SELECT submission_id, 'name' AS column_name, 'exists' AS check_name, CASE WHEN has_name THEN 0 ELSE 1 END AS violations FROM subs
  UNION ALL SELECT submission_id, 'lead_actor', 'exists', CASE WHEN has_lead_actor THEN 0 ELSE 1 END FROM subs
  UNION ALL SELECT submission_id, 'rating', 'exists', CASE WHEN has_rating THEN 0 ELSE 1 END FROM subs
  UNION ALL SELECT submission_id, 'name', 'dtype', 0 FROM subs WHERE has_name
  UNION ALL SELECT submission_id, 'lead_actor', 'dtype', 0 FROM subs WHERE has_lead_actor
  UNION ALL SELECT submission_id, 'rating', 'dtype', CASE WHEN bad_rating > 0 THEN 1 ELSE 0 END FROM subs WHERE has_rating
  UNION ALL SELECT submission_id, 'name', 'not_null', null_name FROM subs WHERE has_name
  UNION ALL SELECT submission_id, 'lead_actor', 'not_null', null_lead_actor FROM subs WHERE has_lead_actor
  UNION ALL SELECT submission_id, 'rating', 'not_null', null_rating FROM subs WHERE has_rating
  UNION ALL SELECT submission_id, 'rating', 'ge', below FROM subs WHERE has_rating AND bad_rating = 0
  UNION ALL SELECT submission_id, 'rating', 'le', above FROM subs WHERE has_rating AND bad_rating = 0),
decided AS (
  SELECT s.submission_id, s.file_name, s.submitted_at, s.n_rows,
         (SELECT count(*) FROM report r WHERE r.submission_id = s.submission_id AND r.violations > 0) AS failures,
         coalesce(regexp_matches(s.file_name, '^[A-Za-z0-9][A-Za-z0-9._-]*$'), false) AS valid_name
  FROM subs s),
winners AS (SELECT file_name, arg_max(submission_id, (submitted_at, submission_id)) AS submission_id
            FROM decided WHERE failures = 0 AND valid_name GROUP BY file_name),
names AS (SELECT w.file_name, w.submission_id, unnest(list_distinct(list_filter(l.header, lambda n: n <> ''))) AS column_name
          FROM winners w JOIN submission_log l USING (submission_id)),
values_of AS (
  SELECT n.file_name, r.row_index, n.column_name,
         nullif(CASE lower(n.column_name) WHEN 'name' THEN r.name WHEN 'lead_actor' THEN r.lead_actor WHEN 'rating' THEN r.rating ELSE r.extra END, '') AS cell
  FROM names n JOIN cells r USING (submission_id)),
types AS (
  SELECT file_name, column_name,
         CASE WHEN count(cell) = 0 THEN 'string'
              WHEN count(cell) = count(*) FILTER (WHERE regexp_matches(cell, '^[+-]?[0-9]+$') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
              WHEN count(cell) = count(*) FILTER (WHERE regexp_matches(cell, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN 'double'
              ELSE 'string' END AS inferred_type
  FROM values_of GROUP BY file_name, column_name)
SELECT v.file_name AS submission, v.row_index AS row_id, v.column_name, t.inferred_type,
       CASE WHEN t.inferred_type = 'bigint' THEN TRY_CAST(v.cell AS BIGINT) END AS bigint_value,
       CASE WHEN t.inferred_type = 'double' THEN TRY_CAST(v.cell AS DOUBLE) END AS double_value,
       CASE WHEN t.inferred_type = 'string' THEN v.cell END AS string_value
FROM values_of v JOIN types t USING (file_name, column_name)
