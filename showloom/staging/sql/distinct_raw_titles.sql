SELECT min(raw_id) AS raw_id, * EXCLUDE (raw_id, exported_at, loaded_at), count(*) AS copies
FROM raw_titles GROUP BY ALL
