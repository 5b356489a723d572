SELECT rating, ((200 * sum(minutes) + count(minutes)) // (2 * count(minutes))) / 100 AS avg_duration,
       min(minutes) AS min_duration, max(minutes) AS max_duration
FROM movie_minutes GROUP BY rating
