SELECT *, num_shows - lag(num_shows) OVER (PARTITION BY genres ORDER BY release_year NULLS LAST) AS diff_shows_yoy
FROM genre_years
ORDER BY genres, release_year DESC NULLS FIRST
