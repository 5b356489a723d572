SELECT raw_id, show_id, show_type, title, director, cast_list, country, date_added, release_year,
       rating, duration, listed_in, description
FROM (
    SELECT raw_id, release_year,
           trim(regexp_replace(COLUMNS(* EXCLUDE (raw_id, release_year, exported_at, loaded_at, added)),
                               '[\r\n]+', ' ', 'g'), ' ' || chr(9) || chr(160)) AS '\0'
    FROM documents)
