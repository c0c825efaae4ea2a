-- People and planets unpacked from usable responses, cleaned, people left-joined to their planet.
WITH usable AS (SELECT * FROM api_pages
  WHERE status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'),
recs AS (SELECT endpoint, unnest(json_extract(body, '$.results[*]')) AS rec FROM usable),
people AS (SELECT CASE WHEN name IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE name END AS name, CASE WHEN homeworld IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE homeworld END AS homeworld, CASE WHEN mass IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE mass END AS mass FROM (SELECT rec->>'name' AS name, rec->>'homeworld' AS homeworld, rec->>'mass' AS mass FROM recs WHERE endpoint = 'people')),
planets AS (SELECT rec->>'name' AS name, rec->>'url' AS url FROM recs WHERE endpoint = 'planets')
SELECT p.name, p.homeworld, TRY_CAST(regexp_extract(replace(p.mass, ',', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS mass, pl.name AS homeworld_name, pl.url
FROM people p LEFT JOIN planets pl ON p.homeworld = pl.url
