SELECT genres, release_year,
       ['year', 'genre', NULL, 'total'][grouping(genres, release_year) + 1] AS row_kind,
       coalesce(sum(num_shows), 0)::BIGINT AS num_shows
FROM genre_years
GROUP BY ROLLUP (genres, release_year)
ORDER BY genres NULLS LAST, release_year DESC NULLS FIRST, row_kind
