-- Planet records with the rotation period typed as an integer.
SELECT url, name, TRY_CAST(regexp_extract(rotation_period, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS rotation_period, orbital_period, diameter, climate, gravity, terrain,
       surface_water, population, residents, films, created, edited
FROM planet_records
