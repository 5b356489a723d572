WITH
-- Staged documents with not-a-number markers as nulls, and the added date read into `added`.
documents AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_added, ' *[A-Za-z]+ [0-9]{1,2}, [0-9]{4} *')
                     AND date_added NOT LIKE '% 0000%'
                THEN try_strptime(trim(date_added, ' '), ['%B %-d, %Y', '%b %-d, %Y'])::DATE
           END AS added
    FROM (
        SELECT raw_id, release_year, exported_at, loaded_at,
               nullif(nullif(COLUMNS(* EXCLUDE (raw_id, release_year, exported_at, loaded_at)),
                             '{"$numberDouble": "NaN"}'), '{"$numberDouble":"NaN"}') AS '\0'
        FROM raw_titles)
),
complete_documents AS (
    SELECT * FROM documents WHERE COLUMNS(*) IS NOT NULL
),
clean_titles AS (
    SELECT raw_id, exported_at, release_year, added AS date_added,
           trim(regexp_replace(description, '[\r\n]+', ' ', 'g'), ' ') AS description,
           trim(COLUMNS(['show_id', 'show_type', 'title', 'director', 'cast_list', 'country',
                         'rating', 'duration', 'listed_in']), ' ') AS '\0'
    FROM complete_documents
),
current_titles AS (
    SELECT * FROM clean_titles
    QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY exported_at DESC, raw_id DESC) = 1
),
-- The distinct items of the four lists of every document.
document_items AS (
    SELECT DISTINCT raw_id, trim(show_id, ' ') AS show_id, dimension, trim(piece, ' ') AS name
    FROM (
        SELECT raw_id, show_id, dimension, unnest(string_split(items, ',')) AS piece
        FROM (SELECT raw_id, show_id,
                     unnest(['directors', 'casting', 'genres', 'countries']) AS dimension,
                     unnest([director, cast_list, listed_in, country]) AS items
              FROM documents))
    WHERE trim(piece, ' ') <> ''
),
current_items AS (
    SELECT show_id, dimension, name FROM document_items
    WHERE raw_id IN (SELECT raw_id FROM current_titles)
),
-- The four dimensions and the four bridges, stacked.
members AS (
    SELECT 'directors' AS dimension, director_id AS member_id, director AS name FROM directors
    UNION ALL SELECT 'casting', actor_id, actor FROM casting
    UNION ALL SELECT 'genres', genre_id, g.genres FROM genres g
    UNION ALL SELECT 'countries', country_id, country FROM countries
),
links AS (
    SELECT 'directors' AS dimension, show_id, director_id AS member_id FROM rt_show_directors
    UNION ALL SELECT 'casting', show_id, actor_id FROM rt_show_casting
    UNION ALL SELECT 'genres', show_id, genre_id FROM rt_show_genres
    UNION ALL SELECT 'countries', show_id, country_id FROM rt_show_countries
),
-- Every row of the nine tables: its key, and its cells as text.
warehouse_rows AS (
    SELECT 'shows' AS table_name, show_id, NULL::VARCHAR AS member_id,
           [show_id, show_type, title, rating, duration, description] AS texts,
           [release_year::VARCHAR, date_added::VARCHAR] AS other_cells
    FROM shows
    UNION ALL SELECT dimension, NULL, member_id, [member_id, name], [] FROM members
    UNION ALL SELECT 'rt_show_' || dimension, show_id, member_id, [show_id, member_id], [] FROM links
),
table_headers(table_name, header) AS (
    VALUES ('shows', 'show_id,show_type,title,release_year,date_added,rating,duration,description'),
           ('directors', 'director_id,director'), ('rt_show_directors', 'show_id,director_id'),
           ('casting', 'actor_id,actor'), ('rt_show_casting', 'show_id,actor_id'),
           ('genres', 'genre_id,genres'), ('rt_show_genres', 'show_id,genre_id'),
           ('countries', 'country_id,country'), ('rt_show_countries', 'show_id,country_id')
),
table_totals AS (
    SELECT table_name, header, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
           coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length
    FROM table_headers
    LEFT JOIN (SELECT *, texts || other_cells AS cells FROM warehouse_rows) USING (table_name)
    GROUP BY ALL
),
parent_ids AS (
    SELECT 'shows' AS parent, show_id AS id FROM shows
    UNION SELECT dimension, member_id FROM members
),
-- The distinct names that each stored show reaches.
show_names AS (
    SELECT DISTINCT dimension, show_id, name
    FROM links JOIN members USING (dimension, member_id) JOIN shows USING (show_id)
),
genre_years AS (
    SELECT name AS genres, release_year, count(DISTINCT show_id) AS num_shows
    FROM show_names JOIN shows USING (show_id)
    WHERE dimension = 'genres'
    GROUP BY ALL
),
movie_minutes AS (
    SELECT show_id, rating, try_cast(regexp_extract(duration, '^([0-9]{1,9})( |$)', 1) AS INT) AS minutes
    FROM shows WHERE show_type = 'Movie'
),
all_join AS (
    SELECT shows.*, director, actor, country, g.genres
    FROM shows
    JOIN rt_show_directors USING (show_id) JOIN directors USING (director_id)
    JOIN rt_show_casting USING (show_id) JOIN casting USING (actor_id)
    JOIN rt_show_countries USING (show_id) JOIN countries USING (country_id)
    JOIN rt_show_genres USING (show_id) JOIN genres g USING (genre_id)
),
credits AS (
    SELECT DISTINCT show_id, actor_id FROM rt_show_casting WHERE actor_id IS NOT NULL
),
latest_rekeys AS (
    SELECT target_table, row_key, new_value FROM corrections
    WHERE edit_kind = 'rekey' AND new_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target_table, row_key ORDER BY made_at DESC, correction_id DESC) = 1
),
-- CSV records with their unquoted fields, unknown values as nulls, and a verdict.
parsed_records AS (
    SELECT *,
           CASE WHEN record_text IN ('', 'show_id,type,title,director,cast,country,date_added,'
                                         || 'release_year,rating,duration,listed_in,description')
                THEN 'skipped'
                WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){12}')
                     AND regexp_full_match(coalesce(fields[8], '0'), '[0-9]{1,9}')
                THEN 'accepted'
                ELSE 'quarantined'
           END AS verdict
    FROM (
        SELECT *,
               [CASE WHEN value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN',
                                        '-nan', 'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND',
                                        '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN value END
                FOR value IN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                              FOR field IN regexp_extract_all(
                                  record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]] AS fields
        FROM csv_records)
),
accepted_records AS (
    SELECT record_id, fields[1] AS show_id, fields[2] AS show_type, fields[3] AS title,
           fields[4] AS director, fields[5] AS cast_list, fields[6] AS country,
           fields[7] AS date_added, try_cast(fields[8] AS INT) AS release_year, fields[9] AS rating,
           fields[10] AS duration, fields[11] AS listed_in, fields[12] AS description
    FROM parsed_records WHERE verdict = 'accepted'
)
