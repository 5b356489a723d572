SELECT * EXCLUDE (exported_at, loaded_at) FROM raw_titles ORDER BY raw_id LIMIT 5
