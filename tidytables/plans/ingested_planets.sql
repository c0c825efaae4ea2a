-- Raw planets from usable responses, with the rotation period typed as an integer.
WITH usable AS (SELECT * FROM api_pages
  WHERE status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'),
recs AS (SELECT fetch_id, unnest(json_extract(body, '$.results[*]')) AS rec FROM usable WHERE endpoint = 'planets'),
raw AS (SELECT rec->>'climate' AS climate, rec->>'created' AS created, rec->>'diameter' AS diameter, rec->>'edited' AS edited, CASE WHEN json_type(rec, '$.films') = 'ARRAY' THEN json_extract_string(rec, '$.films[*]') END AS films, rec->>'gravity' AS gravity, rec->>'name' AS name,
       rec->>'orbital_period' AS orbital_period, rec->>'population' AS population, CASE WHEN json_type(rec, '$.residents') = 'ARRAY' THEN json_extract_string(rec, '$.residents[*]') END AS residents, rec->>'rotation_period' AS rotation_period, rec->>'surface_water' AS surface_water, rec->>'terrain' AS terrain, rec->>'url' AS url FROM recs)
SELECT climate, created, diameter, edited, films, gravity, name, orbital_period, population, residents,
       TRY_CAST(regexp_extract(rotation_period, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS rotation_period, surface_water, terrain, url
FROM raw
