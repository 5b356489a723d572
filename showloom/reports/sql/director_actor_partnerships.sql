SELECT d.name AS director, a.name AS actor, count(DISTINCT show_id) AS num_shows,
       min(release_year) AS first_year, max(release_year) AS last_year,
       num_shows / max(directed) AS director_share
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS directed FROM show_names WHERE dimension = 'directors') d
JOIN show_names a USING (show_id) JOIN shows USING (show_id)
WHERE a.dimension = 'casting' AND a.name <> d.name
GROUP BY d.name, a.name
HAVING num_shows >= 2
