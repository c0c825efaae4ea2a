-- Every version of every person with the interval during which it was the current one.
WITH versions AS (SELECT DISTINCT ON (url, edited) * FROM person_records),
newer AS (
  SELECT v.url, v.edited, min(n.landed_at) AS landed
  FROM versions v JOIN versions n ON n.url = v.url AND CAST(n.edited AS TIMESTAMPTZ) > CAST(v.edited AS TIMESTAMPTZ)
  GROUP BY v.url, v.edited)
SELECT v.url, v.edited, v.batch_id, v.landed_at, v.name, v.height, v.mass, v.hair_color, v.skin_color, v.eye_color, v.birth_year,
       v.gender, v.homeworld, v.films, v.species, v.vehicles, v.starships, v.created,
       CASE WHEN n.landed IS NULL OR n.landed > v.landed_at THEN v.landed_at END AS current_from,
       CASE WHEN n.landed > v.landed_at THEN n.landed END AS current_to,
       n.landed IS NULL AS is_current
FROM versions v LEFT JOIN newer n USING (url, edited)
