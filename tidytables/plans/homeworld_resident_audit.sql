-- Links between a person and a planet that only one of the two states, with the reason.
WITH people AS (SELECT url, CASE WHEN homeworld IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE homeworld END AS homeworld FROM person_records
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1),
planets AS (SELECT url, residents FROM planet_records
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1),
named AS (SELECT url AS person_url, homeworld AS planet_url FROM people WHERE homeworld IS NOT NULL),
listed AS (SELECT DISTINCT person_url, planet_url FROM (SELECT unnest(residents) AS person_url, url AS planet_url FROM planets) WHERE person_url IS NOT NULL)
SELECT person_url, planet_url, CASE WHEN planet_url IN (SELECT url FROM planets WHERE url IS NOT NULL) THEN 'not_in_residents' ELSE 'unknown_planet' END AS problem
FROM (SELECT * FROM named EXCEPT SELECT * FROM listed)
UNION ALL
SELECT person_url, planet_url, CASE WHEN person_url IN (SELECT url FROM people WHERE url IS NOT NULL) THEN 'other_homeworld' ELSE 'unknown_person' END
FROM (SELECT * FROM listed EXCEPT SELECT * FROM named)
