SELECT 'rt_show_' || dimension AS table_name, 'show_id' AS column_name, show_id AS missing_id,
       count(*) AS row_count
FROM links ANTI JOIN shows USING (show_id)
GROUP BY ALL
UNION ALL
SELECT 'rt_show_' || dimension,
       CASE dimension WHEN 'directors' THEN 'director_id' WHEN 'casting' THEN 'actor_id'
                      WHEN 'genres' THEN 'genre_id' ELSE 'country_id' END,
       member_id, count(*)
FROM links ANTI JOIN members USING (dimension, member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
