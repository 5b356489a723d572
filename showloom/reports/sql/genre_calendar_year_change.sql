SELECT now.*, coalesce(earlier.num_shows, 0) AS previous_shows, now.num_shows - previous_shows AS diff_shows,
       diff_shows / earlier.num_shows AS growth
FROM genre_years now
LEFT JOIN genre_years earlier ON earlier.genres = now.genres AND earlier.release_year = now.release_year::BIGINT - 1
WHERE now.release_year IS NOT NULL
