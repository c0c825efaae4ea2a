-- Masses of the current people of each planet.
WITH cur AS (SELECT * FROM person_records
QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1),
nulled AS (SELECT url AS person_url, batch_id, landed_at,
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
         CASE WHEN url IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE url END AS url FROM cur),
planets AS (SELECT url, name FROM planet_records
            QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1),
living AS (
SELECT p.person_url, p.name, p.homeworld, TRY_CAST(regexp_extract(replace(p.mass, ',', ''), '^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS mass, pl.name AS homeworld_name, pl.url
FROM nulled p LEFT JOIN planets pl ON p.homeworld = pl.url)
SELECT url, homeworld_name, count(*) AS n_people, count(mass) AS n_weighed,
       favg(mass) AS mean_mass, median(mass) AS median_mass, max(mass) AS max_mass
FROM living WHERE url IS NOT NULL GROUP BY url, homeworld_name
