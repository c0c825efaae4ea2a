-- One current row per planet: placeholders nulled, plain whole numbers typed.
SELECT CASE WHEN url NOT IN ('unknown', 'none', 'null', 'na', '') THEN url END AS url, CASE WHEN name NOT IN ('unknown', 'none', 'null', 'na', '') THEN name END AS name,
       TRY_CAST(nullif(regexp_extract(replace(rotation_period, ',', ''), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS rotation_period,
       TRY_CAST(nullif(regexp_extract(replace(orbital_period, ',', ''), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS orbital_period,
       TRY_CAST(nullif(regexp_extract(replace(diameter, ',', ''), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS diameter,
       CASE WHEN climate NOT IN ('unknown', 'none', 'null', 'na', '') THEN climate END AS climate,
       CASE WHEN gravity NOT IN ('unknown', 'none', 'null', 'na', '') THEN gravity END AS gravity,
       CASE WHEN terrain NOT IN ('unknown', 'none', 'null', 'na', '') THEN terrain END AS terrain,
       TRY_CAST(nullif(regexp_extract(replace(surface_water, ',', ''), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS surface_water,
       TRY_CAST(nullif(regexp_extract(replace(population, ',', ''), '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS population,
       residents, films,
       CASE WHEN created NOT IN ('unknown', 'none', 'null', 'na', '') THEN created END AS created,
       CASE WHEN edited NOT IN ('unknown', 'none', 'null', 'na', '') THEN edited END AS edited
FROM planet_records
QUALIFY row_number() OVER (PARTITION BY planet_records.url ORDER BY TRY_CAST(planet_records.edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1
