-- What changed in each person from one version to the next, value by value.
WITH versions AS (SELECT DISTINCT ON (url, edited) * FROM person_records),
pairs AS (
  SELECT *, lag(edited) OVER w AS previous_edited,
         lag(name) OVER w AS old_name, lag(height) OVER w AS old_height, lag(mass) OVER w AS old_mass, lag(hair_color) OVER w AS old_hair_color, lag(skin_color) OVER w AS old_skin_color, lag(eye_color) OVER w AS old_eye_color, lag(birth_year) OVER w AS old_birth_year, lag(gender) OVER w AS old_gender, lag(homeworld) OVER w AS old_homeworld, lag(created) OVER w AS old_created, lag(films) OVER w AS old_films, lag(species) OVER w AS old_species, lag(vehicles) OVER w AS old_vehicles, lag(starships) OVER w AS old_starships
  FROM versions WINDOW w AS (PARTITION BY url ORDER BY CAST(edited AS TIMESTAMPTZ))),
later AS (SELECT * FROM pairs WHERE previous_edited IS NOT NULL)
SELECT url, edited, previous_edited, 'name' AS column_name, old_name AS old_value, name AS new_value FROM later WHERE old_name IS DISTINCT FROM name
UNION ALL SELECT url, edited, previous_edited, 'height' AS column_name, old_height AS old_value, height AS new_value FROM later WHERE old_height IS DISTINCT FROM height
UNION ALL SELECT url, edited, previous_edited, 'mass' AS column_name, old_mass AS old_value, mass AS new_value FROM later WHERE old_mass IS DISTINCT FROM mass
UNION ALL SELECT url, edited, previous_edited, 'hair_color' AS column_name, old_hair_color AS old_value, hair_color AS new_value FROM later WHERE old_hair_color IS DISTINCT FROM hair_color
UNION ALL SELECT url, edited, previous_edited, 'skin_color' AS column_name, old_skin_color AS old_value, skin_color AS new_value FROM later WHERE old_skin_color IS DISTINCT FROM skin_color
UNION ALL SELECT url, edited, previous_edited, 'eye_color' AS column_name, old_eye_color AS old_value, eye_color AS new_value FROM later WHERE old_eye_color IS DISTINCT FROM eye_color
UNION ALL SELECT url, edited, previous_edited, 'birth_year' AS column_name, old_birth_year AS old_value, birth_year AS new_value FROM later WHERE old_birth_year IS DISTINCT FROM birth_year
UNION ALL SELECT url, edited, previous_edited, 'gender' AS column_name, old_gender AS old_value, gender AS new_value FROM later WHERE old_gender IS DISTINCT FROM gender
UNION ALL SELECT url, edited, previous_edited, 'homeworld' AS column_name, old_homeworld AS old_value, homeworld AS new_value FROM later WHERE old_homeworld IS DISTINCT FROM homeworld
UNION ALL SELECT url, edited, previous_edited, 'created' AS column_name, old_created AS old_value, created AS new_value FROM later WHERE old_created IS DISTINCT FROM created
UNION ALL SELECT url, edited, previous_edited, 'films', x, NULL FROM (SELECT *, unnest(list_distinct(old_films)) AS x FROM later) WHERE NOT coalesce(list_contains(films, x), false)
UNION ALL SELECT url, edited, previous_edited, 'films', NULL, x FROM (SELECT *, unnest(list_distinct(films)) AS x FROM later) WHERE NOT coalesce(list_contains(old_films, x), false)
UNION ALL SELECT url, edited, previous_edited, 'species', x, NULL FROM (SELECT *, unnest(list_distinct(old_species)) AS x FROM later) WHERE NOT coalesce(list_contains(species, x), false)
UNION ALL SELECT url, edited, previous_edited, 'species', NULL, x FROM (SELECT *, unnest(list_distinct(species)) AS x FROM later) WHERE NOT coalesce(list_contains(old_species, x), false)
UNION ALL SELECT url, edited, previous_edited, 'vehicles', x, NULL FROM (SELECT *, unnest(list_distinct(old_vehicles)) AS x FROM later) WHERE NOT coalesce(list_contains(vehicles, x), false)
UNION ALL SELECT url, edited, previous_edited, 'vehicles', NULL, x FROM (SELECT *, unnest(list_distinct(vehicles)) AS x FROM later) WHERE NOT coalesce(list_contains(old_vehicles, x), false)
UNION ALL SELECT url, edited, previous_edited, 'starships', x, NULL FROM (SELECT *, unnest(list_distinct(old_starships)) AS x FROM later) WHERE NOT coalesce(list_contains(starships, x), false)
UNION ALL SELECT url, edited, previous_edited, 'starships', NULL, x FROM (SELECT *, unnest(list_distinct(starships)) AS x FROM later) WHERE NOT coalesce(list_contains(old_starships, x), false)
