SELECT s.*,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'directors'), []) AS directors,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'casting'), []) AS actors,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'genres'), []) AS genres,
       coalesce(list(name ORDER BY name) FILTER (dimension = 'countries'), []) AS countries
FROM (SELECT DISTINCT * FROM shows) s LEFT JOIN show_names USING (show_id)
GROUP BY ALL
