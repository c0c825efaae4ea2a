-- Raw people from usable responses, cleaned: placeholders nulled, typed height, mass and birth year.
WITH usable AS (SELECT * FROM api_pages
  WHERE status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'),
recs AS (SELECT fetch_id, unnest(json_extract(body, '$.results[*]')) AS rec FROM usable WHERE endpoint = 'people'),
raw AS (SELECT rec->>'birth_year' AS birth_year, rec->>'created' AS created, rec->>'edited' AS edited, rec->>'eye_color' AS eye_color, CASE WHEN json_type(rec, '$.films') = 'ARRAY' THEN json_extract_string(rec, '$.films[*]') END AS films, rec->>'gender' AS gender, rec->>'hair_color' AS hair_color,
       rec->>'height' AS height, rec->>'homeworld' AS homeworld, rec->>'mass' AS mass, rec->>'name' AS name, rec->>'skin_color' AS skin_color, CASE WHEN json_type(rec, '$.species') = 'ARRAY' THEN json_extract_string(rec, '$.species[*]') END AS species, CASE WHEN json_type(rec, '$.starships') = 'ARRAY' THEN json_extract_string(rec, '$.starships[*]') END AS starships, rec->>'url' AS url, CASE WHEN json_type(rec, '$.vehicles') = 'ARRAY' THEN json_extract_string(rec, '$.vehicles[*]') END AS vehicles FROM recs),
nulled AS (SELECT CASE WHEN birth_year IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE birth_year END AS birth_year, CASE WHEN created IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE created END AS created, CASE WHEN edited IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE edited END AS edited, CASE WHEN eye_color IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE eye_color END AS eye_color, films, CASE WHEN gender IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE gender END AS gender, CASE WHEN hair_color IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE hair_color END AS hair_color, CASE WHEN height IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE height END AS height, CASE WHEN homeworld IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE homeworld END AS homeworld, CASE WHEN mass IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE mass END AS mass, CASE WHEN name IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE name END AS name, CASE WHEN skin_color IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE skin_color END AS skin_color, species, starships, CASE WHEN url IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE url END AS url, vehicles FROM raw)
SELECT TRY_CAST(trunc(TRY_CAST(regexp_extract(replace(birth_year, 'BBY', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) AS INTEGER) AS birth_year, created, edited, eye_color, films, gender, hair_color, TRY_CAST(regexp_extract(height, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS height, homeworld,
       TRY_CAST(regexp_extract(replace(mass, ',', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS mass, name, skin_color, species, starships, url, vehicles
FROM nulled
