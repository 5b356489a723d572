SELECT show_id, show_type, title, release_year, date_added, rating, duration, description,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'directors'), []) AS directors,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'casting'), []) AS actors,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'genres'), []) AS genres,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'countries'), []) AS countries
FROM current_titles LEFT JOIN current_items USING (show_id)
GROUP BY ALL
