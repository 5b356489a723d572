SELECT show_id, first(show_id) OVER (listing ORDER BY date_added, show_id) AS keep_show_id,
       count(*) OVER listing AS group_size
FROM (SELECT *, trim(regexp_replace(lower(title), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS name FROM current_titles)
WHERE name <> ''
WINDOW listing AS (PARTITION BY show_type, release_year, name)
QUALIFY group_size > 1
