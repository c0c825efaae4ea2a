-- Records of every usable people response with the fetch id of their response.
WITH usable AS (SELECT * FROM api_pages
  WHERE status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'),
recs AS (SELECT fetch_id, unnest(json_extract(body, '$.results[*]')) AS rec FROM usable WHERE endpoint = 'people')
SELECT fetch_id, rec->>'birth_year' AS birth_year, rec->>'created' AS created, rec->>'edited' AS edited, rec->>'eye_color' AS eye_color, CASE WHEN json_type(rec, '$.films') = 'ARRAY' THEN json_extract_string(rec, '$.films[*]') END AS films, rec->>'gender' AS gender, rec->>'hair_color' AS hair_color,
       rec->>'height' AS height, rec->>'homeworld' AS homeworld, rec->>'mass' AS mass, rec->>'name' AS name, rec->>'skin_color' AS skin_color, CASE WHEN json_type(rec, '$.species') = 'ARRAY' THEN json_extract_string(rec, '$.species[*]') END AS species, CASE WHEN json_type(rec, '$.starships') = 'ARRAY' THEN json_extract_string(rec, '$.starships[*]') END AS starships, rec->>'url' AS url, CASE WHEN json_type(rec, '$.vehicles') = 'ARRAY' THEN json_extract_string(rec, '$.vehicles[*]') END AS vehicles
FROM recs
