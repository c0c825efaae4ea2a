-- Cells of the latest submission of each valid file name, empty cells as null.
WITH cells AS (SELECT DISTINCT * FROM submission_rows),
latest AS (SELECT file_name, arg_max(submission_id, (submitted_at, submission_id)) AS submission_id
           FROM submission_log WHERE regexp_matches(file_name, '^[A-Za-z0-9][A-Za-z0-9._-]*$') GROUP BY file_name)
SELECT l.file_name AS submission, c.row_index AS row_id, nullif(c.name, '') AS name,
       nullif(c.lead_actor, '') AS lead_actor, nullif(c.rating, '') AS rating, nullif(c.extra, '') AS extra
FROM latest l JOIN cells c USING (submission_id)
