WITH chosen AS (
    SELECT parent, id, new_value, count(*) OVER (PARTITION BY parent, new_value) AS claims
    FROM latest_rekeys JOIN parent_ids ON target_table = parent AND row_key = id),
moves AS (
    SELECT * FROM chosen c
    WHERE claims = 1 AND NOT EXISTS (FROM parent_ids p WHERE p.parent = c.parent AND p.id = c.new_value))
SELECT table_name, coalesce(s.new_value, w.show_id) AS show_id,
       coalesce(m.new_value, w.member_id) AS member_id, count(*) AS row_count
FROM warehouse_rows w
LEFT JOIN moves s ON s.parent = 'shows' AND s.id = w.show_id
LEFT JOIN moves m ON m.parent = replace(table_name, 'rt_show_', '') AND m.id = w.member_id
GROUP BY ALL
