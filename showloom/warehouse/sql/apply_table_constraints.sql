WITH dims(dimension, id_column) AS (
    VALUES ('directors', 'director_id'), ('casting', 'actor_id'), ('genres', 'genre_id'),
           ('countries', 'country_id')),
offenders AS (
    SELECT table_name, 'primary' AS checked FROM warehouse_rows
    QUALIFY count(*) OVER (PARTITION BY table_name, show_id, member_id) > 1
            OR (member_id IS NULL AND table_name <> 'shows')
    UNION ALL
    SELECT 'rt_show_' || dimension, 'show' FROM links ANTI JOIN shows USING (show_id)
    UNION ALL
    SELECT 'rt_show_' || dimension, 'member' FROM links ANTI JOIN members USING (dimension, member_id)
    WHERE member_id IS NOT NULL),
checks(table_name, checked, key_columns) AS (
    SELECT 'shows', 'primary', 'show_id'
    UNION ALL SELECT dimension, 'primary', id_column FROM dims
    UNION ALL SELECT 'rt_show_' || dimension, unnest(['primary', 'show', 'member']),
                     unnest(['show_id,' || id_column, 'show_id', id_column]) FROM dims)
SELECT table_name, if(checked = 'primary', 'primary', 'foreign') AS kind, key_columns,
       count(offenders.checked) AS violations, NOT EXISTS (FROM offenders) AS accepted
FROM checks LEFT JOIN offenders USING (table_name, checked)
GROUP BY table_name, checked, key_columns
