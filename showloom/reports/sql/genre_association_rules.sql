WITH listed AS (SELECT show_id, name FROM current_items WHERE dimension = 'genres'),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY given) AS given_titles
    FROM (SELECT show_id, if(a.name = b.name, [a.name], [a.name, b.name]) AS given
          FROM listed a JOIN listed b USING (show_id) WHERE a.name <= b.name)),
conclusions AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS then_titles, count(DISTINCT show_id) OVER () AS total
    FROM listed)
SELECT array_to_string(given, ',') AS given_genres, name AS then_genre, count(*) AS num_titles,
       num_titles / given_titles AS confidence, confidence / (then_titles / total) AS lift
FROM premises JOIN conclusions USING (show_id)
WHERE NOT list_contains(given, name)
GROUP BY given, name, given_titles, then_titles, total
HAVING num_titles >= 2 AND num_titles * 1000 >= total
