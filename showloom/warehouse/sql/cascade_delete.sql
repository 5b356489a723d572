WITH doomed AS (
    SELECT parent, id FROM parent_ids
    JOIN corrections ON edit_kind = 'delete' AND target_table = parent AND row_key = id)
SELECT table_name, show_id, member_id, count(*) AS row_count
FROM warehouse_rows
WHERE NOT EXISTS (FROM doomed WHERE parent = 'shows' AND id = show_id)
  AND NOT EXISTS (FROM doomed WHERE parent = replace(table_name, 'rt_show_', '') AND id = member_id)
GROUP BY ALL
