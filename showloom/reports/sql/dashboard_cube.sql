SELECT show_type, c.name AS country, g.name AS genres, grouping(show_type, c.name, g.name)::INT AS rolled_up,
       count(DISTINCT s.show_id) AS num_shows
FROM shows s
LEFT JOIN show_names c ON c.show_id = s.show_id AND c.dimension = 'countries'
LEFT JOIN show_names g ON g.show_id = s.show_id AND g.dimension = 'genres'
GROUP BY CUBE (show_type, c.name, g.name)
HAVING count(*) > 0
