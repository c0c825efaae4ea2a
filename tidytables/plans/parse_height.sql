-- Each distinct height text, its integer value and whether it parsed.
SELECT height, TRY_CAST(regexp_extract(height, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS height_int, height IS NULL OR TRY_CAST(regexp_extract(height, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL AS ok
FROM (SELECT DISTINCT height FROM person_records)
