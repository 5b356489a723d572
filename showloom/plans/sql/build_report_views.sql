SELECT 'q1_top_actors_per_num_shows' AS view_name, least(count(DISTINCT name), 5) AS row_count, 1 AS created_in_run
FROM show_names WHERE dimension = 'casting'
UNION ALL
SELECT 'q2_num_shows_per_year_n_genre', count(*) + count(DISTINCT genres) + 1, 1 FROM genre_years
UNION ALL
SELECT 'q2_num_shows_yoy_per_genre', count(*), 2 FROM genre_years
UNION ALL
SELECT 'q3_movie_dur_per_content_rating', count(*), 2 FROM (SELECT DISTINCT rating FROM movie_minutes)
UNION ALL
SELECT 'q4_top_directors_per_num_shows', least(count(DISTINCT name), 10), 2
FROM show_names WHERE dimension = 'directors'
