-- One row per planet url: the row with the greatest edited instant.
SELECT url, name, rotation_period, orbital_period, diameter, climate, gravity, terrain,
       surface_water, population, residents, films, created, edited
FROM planet_records
QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1
