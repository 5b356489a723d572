WITH survivors AS (
    SELECT dimension, member_id, min(member_id) OVER (PARTITION BY dimension, min(name)) AS survivor
    FROM members GROUP BY dimension, member_id HAVING count(DISTINCT name) = 1)
SELECT 'rt_show_' || dimension AS table_name, show_id, coalesce(survivor, links.member_id) AS member_id,
       count(*) AS source_rows
FROM links LEFT JOIN survivors USING (dimension, member_id)
GROUP BY ALL
