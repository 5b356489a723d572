SELECT name AS genres, release_year, count(*) AS num_shows
FROM current_titles JOIN current_items USING (show_id)
WHERE dimension = 'genres'
GROUP BY ALL
