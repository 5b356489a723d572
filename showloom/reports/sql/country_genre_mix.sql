SELECT country, genres, count(*) AS num_shows, sum(weight) AS weighted_shows,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY country) AS country_share
FROM (SELECT c.name AS country, g.name AS genres, 1 / count(*) OVER (PARTITION BY show_id) AS weight
      FROM show_names c JOIN show_names g USING (show_id)
      WHERE c.dimension = 'countries' AND g.dimension = 'genres')
GROUP BY country, genres
