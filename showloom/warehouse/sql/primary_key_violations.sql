SELECT table_name, show_id, member_id, count(*) AS row_count,
       count(DISTINCT texts || other_cells) AS distinct_rows
FROM warehouse_rows
GROUP BY ALL
HAVING count(*) > 1 OR (member_id IS NULL AND table_name <> 'shows')
