WITH titles AS (
    SELECT *, try_strptime(trim(date_added, ' '), ['%B %-d, %Y', '%b %-d, %Y'])::DATE AS added
    FROM (SELECT * FROM accepted_records WHERE COLUMNS(*) IS NOT NULL)
    WHERE regexp_full_match(date_added, ' *[A-Za-z]+ [0-9]{1,2}, [0-9]{4} *') AND year(added) > 0
    QUALIFY row_number() OVER (PARTITION BY trim(show_id, ' ') ORDER BY record_id DESC) = 1),
items AS (
    SELECT DISTINCT record_id, i, trim(piece, ' ') AS name
    FROM (SELECT record_id, i, unnest(string_split(items, ',')) AS piece
          FROM (SELECT record_id, unnest(range(4)) AS i, unnest([director, cast_list, country, listed_in]) AS items
                FROM titles))
    WHERE name <> '')
SELECT trim(show_id, ' ') AS show_id, trim(show_type, ' ') AS show_type, trim(title, ' ') AS title, release_year,
       added AS date_added, trim(rating, ' ') AS rating, trim(duration, ' ') AS duration,
       trim(regexp_replace(description, '[\r\n]+', ' ', 'g'), ' ') AS description,
       d.name AS director, a.name AS actor, c.name AS country, g.name AS genres
FROM titles
JOIN items d USING (record_id) JOIN items a USING (record_id)
JOIN items c USING (record_id) JOIN items g USING (record_id)
WHERE d.i = 0 AND a.i = 1 AND c.i = 2 AND g.i = 3
