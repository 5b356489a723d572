SELECT raw_id, show_id, show_type, title, release_year, date_added, rating, duration, description
FROM clean_titles
