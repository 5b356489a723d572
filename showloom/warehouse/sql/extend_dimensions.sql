WITH highest AS (
    SELECT dimension, max(try_cast(regexp_extract(member_id, '^dt([0-9]+)$', 1) AS HUGEINT)) AS number
    FROM (SELECT dimension, member_id FROM members UNION SELECT dimension, member_id FROM links)
    GROUP BY ALL),
added AS (
    SELECT dimension, name,
           (coalesce(number, -1) + row_number() OVER (PARTITION BY dimension ORDER BY name))::VARCHAR AS digits,
           CASE dimension WHEN 'directors' THEN 5 WHEN 'casting' THEN 6 ELSE 3 END AS width
    FROM (SELECT dimension, name FROM current_items EXCEPT SELECT dimension, name FROM members)
    LEFT JOIN highest USING (dimension))
SELECT dimension, name, min(members.member_id) AS kept_id, kept_id AS member_id
FROM members GROUP BY dimension, name
UNION ALL
SELECT dimension, name, NULL, 'dt' || repeat('0', greatest(width - length(digits), 0)) || digits FROM added
