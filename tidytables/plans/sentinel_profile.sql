-- Placeholder-like values per text column of person records, exact ones marked.
WITH texts AS (
  SELECT name, height, mass, hair_color, skin_color, eye_color, birth_year, gender,
         homeworld, created, edited, url
  FROM person_records),
cells AS (
  SELECT column_name, value FROM texts
  UNPIVOT INCLUDE NULLS (value FOR column_name IN
    (name, height, mass, hair_color, skin_color, eye_color, birth_year, gender, homeworld, created, edited, url)))
SELECT column_name, value, count(*) AS n_rows,
       coalesce(value IN ('unknown', 'none', 'null', 'na', ''), false) AS exact
FROM cells
WHERE value IS NULL OR lower(trim(value)) IN ('unknown', 'none', 'null', 'na', 'n/a', '')
GROUP BY column_name, value
