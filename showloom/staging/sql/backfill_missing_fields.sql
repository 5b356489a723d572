SELECT id AS show_id, show_type, title, director, cast_list, country, date_added, release_year, rating,
       duration, listed_in, description,
       (list_count([show_type, title, director, cast_list, country, date_added, release_year::VARCHAR,
                    rating, duration, listed_in, description]) - present)::INT AS filled_fields
FROM (
    SELECT trim(show_id, ' ') AS id,
           any_value(COLUMNS(* EXCLUDE (show_id, raw_id, exported_at))
                     ORDER BY exported_at DESC, raw_id DESC) AS '\0'
    FROM (SELECT *, list_count([show_type, title, director, cast_list, country, date_added,
                                release_year::VARCHAR, rating, duration, listed_in, description]) AS present
          FROM documents WHERE show_id IS NOT NULL)
    GROUP BY id)
