-- Per exact file name: whether it is a safe storage key, and its number of submissions.
SELECT file_name, coalesce(regexp_matches(file_name, '^[A-Za-z0-9][A-Za-z0-9._-]*$'), false) AS valid,
       count(*) AS n_submissions
FROM submission_log GROUP BY file_name
