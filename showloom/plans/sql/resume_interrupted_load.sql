SELECT show_id, title, name AS actor
FROM current_titles JOIN current_items USING (show_id)
WHERE dimension = 'casting'
