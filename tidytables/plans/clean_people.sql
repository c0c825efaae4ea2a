-- Cleaned person records: placeholders nulled, then typed height, mass and birth year.
WITH nulled AS (SELECT batch_id, landed_at,
         CASE WHEN name IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE name END AS name,
         CASE WHEN height IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE height END AS height,
         CASE WHEN mass IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE mass END AS mass,
         CASE WHEN hair_color IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE hair_color END AS hair_color,
         CASE WHEN skin_color IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE skin_color END AS skin_color,
         CASE WHEN eye_color IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE eye_color END AS eye_color,
         CASE WHEN birth_year IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE birth_year END AS birth_year,
         CASE WHEN gender IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE gender END AS gender,
         CASE WHEN homeworld IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE homeworld END AS homeworld,
         films, species, vehicles, starships,
         CASE WHEN created IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE created END AS created,
         CASE WHEN edited IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE edited END AS edited,
         CASE WHEN url IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE url END AS url FROM person_records)
SELECT batch_id, landed_at, name, TRY_CAST(regexp_extract(height, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS height, TRY_CAST(regexp_extract(replace(mass, ',', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS mass, hair_color, skin_color, eye_color,
       TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(birth_year, 'BBY', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) AS INTEGER) AS birth_year, gender, homeworld, films, species, vehicles, starships, created, edited, url
FROM nulled
