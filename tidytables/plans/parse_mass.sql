-- Each distinct mass text, its value with commas removed and whether it parsed.
SELECT mass, TRY_CAST(regexp_extract(replace(mass, ',', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS mass_double, mass IS NULL OR TRY_CAST(regexp_extract(replace(mass, ',', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) IS NOT NULL AS ok
FROM (SELECT DISTINCT mass FROM person_records)
