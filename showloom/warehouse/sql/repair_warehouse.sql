WITH keys AS (
    SELECT table_name, show_id, member_id, count(*) AS n, count(DISTINCT texts || other_cells) AS variants
    FROM warehouse_rows GROUP BY ALL),
judged AS (
    SELECT *,
           CASE WHEN table_name LIKE 'rt_show_%' THEN
                EXISTS (FROM keys p WHERE p.table_name = 'shows' AND p.show_id = k.show_id AND p.variants = 1)
                AND EXISTS (FROM keys p WHERE 'rt_show_' || p.table_name = k.table_name
                                              AND p.member_id = k.member_id AND p.variants = 1)
                ELSE variants = 1
           END AS survives
    FROM keys k)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS rows_in,
       coalesce(sum(n - variants), 0)::BIGINT AS repeats_removed,
       coalesce(sum(variants) FILTER (NOT survives), 0)::BIGINT AS quarantined,
       count(*) FILTER (survives) AS rows_out
FROM table_headers LEFT JOIN judged USING (table_name)
GROUP BY table_name
