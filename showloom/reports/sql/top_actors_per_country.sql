SELECT c.name AS country, (row_number() OVER (PARTITION BY c.name ORDER BY count(*) DESC, a.name))::INT AS place,
       a.name AS actor, count(*) AS num_shows
FROM show_names c JOIN show_names a USING (show_id)
WHERE c.dimension = 'countries' AND a.dimension = 'casting'
GROUP BY c.name, a.name
QUALIFY place <= 5
