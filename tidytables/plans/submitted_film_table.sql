-- All complete film rows with a whole rating from 0 to 10, as one submitted table.
SELECT 'films.csv' AS submission, submission_id, row_index, name, lead_actor, TRY_CAST(rating AS BIGINT) AS rating, nullif(extra, '') AS extra
FROM (SELECT DISTINCT * FROM submission_rows)
WHERE name <> '' AND lead_actor <> '' AND regexp_full_match(rating, '[+-]?[0-9]+') AND TRY_CAST(rating AS BIGINT) BETWEEN 0 AND 10
