SELECT name AS actor, count(*) AS num_shows_starred
FROM current_items WHERE dimension = 'casting'
GROUP BY name
ORDER BY 2 DESC, 1 LIMIT 5
