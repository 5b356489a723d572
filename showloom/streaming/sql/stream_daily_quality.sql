SELECT exported_at::DATE AS export_day, count(*) AS deliveries,
       count(*) FILTER (raw_id IN (SELECT raw_id FROM complete_documents)) AS complete_rows,
       count(*) FILTER (loaded_at > exported_at + INTERVAL 24 HOURS) AS late_rows,
       max(loaded_at) AS last_loaded_at
FROM raw_titles GROUP BY export_day
