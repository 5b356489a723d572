WITH RECURSIVE walk AS (
    SELECT target_table, row_key, new_value AS here, [row_key] AS passed FROM latest_rekeys
    UNION ALL
    SELECT w.target_table, w.row_key, s.new_value, list_append(passed, here)
    FROM walk w JOIN latest_rekeys s ON s.target_table = w.target_table AND s.row_key = here
    WHERE NOT list_contains(passed, here)),
ends AS (
    SELECT * FROM walk w
    WHERE NOT EXISTS (FROM latest_rekeys s WHERE s.target_table = w.target_table AND s.row_key = here))
SELECT target_table, row_key, here AS final_key, len(passed)::INT AS hops, here IS NULL AS endless
FROM latest_rekeys LEFT JOIN ends USING (target_table, row_key)
