SELECT name AS director, count(DISTINCT show_id) AS num_shows,
       ((200 * sum(minutes) + count(minutes)) // (2 * count(minutes))) / 100 AS avg_duration
FROM show_names LEFT JOIN (SELECT DISTINCT show_id, minutes FROM movie_minutes) USING (show_id)
WHERE dimension = 'directors'
GROUP BY name
ORDER BY 2 DESC, 1 LIMIT 10
