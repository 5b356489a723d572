WITH merged AS (
    SELECT show_id, show_type, title, release_year, date_added, rating, duration, description
    FROM current_titles
    UNION
    SELECT * FROM shows ANTI JOIN current_titles USING (show_id)),
names AS (
    SELECT show_id, dimension, name FROM current_items
    UNION
    SELECT show_id, dimension, name FROM show_names ANTI JOIN current_titles USING (show_id))
SELECT merged.*,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'directors'), []) AS directors,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'casting'), []) AS actors,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'genres'), []) AS genres,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'countries'), []) AS countries
FROM merged LEFT JOIN names USING (show_id)
GROUP BY ALL
