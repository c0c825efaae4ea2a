-- One row per person url: the version with the greatest edited instant.
SELECT url, batch_id, landed_at, name, height, mass, hair_color, skin_color, eye_color, birth_year,
       gender, homeworld, films, species, vehicles, starships, created, edited
FROM (SELECT * FROM person_records
QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1)
