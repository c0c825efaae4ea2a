-- Per exact file name: the submission that last replaced it, and the number of submissions.
SELECT file_name, arg_max(submission_id, (submitted_at, submission_id)) AS submission_id,
       arg_max(submitted_at, (submitted_at, submission_id)) AS submitted_at, count(*) AS n_submissions
FROM submission_log GROUP BY file_name
