SELECT DISTINCT * EXCLUDE (raw_id, loaded_at) FROM raw_titles
