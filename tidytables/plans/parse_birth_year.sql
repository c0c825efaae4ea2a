-- Each distinct birth-year text, its truncated year and whether it parsed.
SELECT birth_year, TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(birth_year, 'BBY', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) AS INTEGER) AS year, birth_year IS NULL OR TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(birth_year, 'BBY', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) AS INTEGER) IS NOT NULL AS ok
FROM (SELECT DISTINCT birth_year FROM person_records)
