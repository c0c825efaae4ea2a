-- Current people per planet url, zero for planets nobody lives on.
WITH cur AS (SELECT * FROM person_records
QUALIFY row_number() OVER (PARTITION BY url ORDER BY TRY_CAST(edited AS TIMESTAMPTZ) DESC NULLS LAST) = 1),
hw AS (SELECT CASE WHEN homeworld IN ('unknown', 'none', 'null', 'na', '') THEN NULL ELSE homeworld END AS homeworld FROM cur),
counts AS (SELECT homeworld, count(*) AS n FROM hw WHERE homeworld IS NOT NULL GROUP BY homeworld)
SELECT u.url, coalesce(c.n, 0) AS n_people
FROM (SELECT DISTINCT url FROM planet_records) u LEFT JOIN counts c ON c.homeworld = u.url
