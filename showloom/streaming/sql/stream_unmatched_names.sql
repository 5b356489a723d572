SELECT dimension, name, count(*) AS mentions, min(exported_at) AS first_exported_at
FROM document_items JOIN raw_titles USING (raw_id) ANTI JOIN members USING (dimension, name)
GROUP BY ALL
