SELECT show_id, show_type, title, release_year, date_added, rating, duration, description, raw_id
FROM current_titles
