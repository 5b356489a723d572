SELECT *, show_rows * director_rows * actor_rows * country_rows * genre_rows AS view_rows
FROM (
    SELECT show_id, show_rows,
           count(*) FILTER (dimension = 'directors') AS director_rows,
           count(*) FILTER (dimension = 'casting') AS actor_rows,
           count(*) FILTER (dimension = 'countries') AS country_rows,
           count(*) FILTER (dimension = 'genres') AS genre_rows
    FROM (SELECT show_id, count(*) AS show_rows FROM shows GROUP BY ALL)
    LEFT JOIN (links JOIN members USING (dimension, member_id)) USING (show_id)
    GROUP BY ALL)
