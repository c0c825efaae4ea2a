-- Planet urls found in two or more rows, with rows and distinct edited values.
SELECT url, count(*) AS n_rows, count(DISTINCT edited) AS n_versions
FROM planet_records GROUP BY url HAVING count(*) >= 2
