SELECT DISTINCT r.show_id, title, release_year, listed_in, name AS genre
FROM raw_titles r JOIN document_items USING (raw_id)
WHERE dimension = 'genres'
