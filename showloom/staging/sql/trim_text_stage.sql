SELECT raw_id, show_id, show_type, title, director, cast_list, country, date_added, release_year,
       rating, duration, listed_in, description, exported_at, loaded_at
FROM (
    SELECT raw_id, release_year, exported_at, loaded_at,
           trim(COLUMNS(* EXCLUDE (raw_id, release_year, exported_at, loaded_at)), ' ') AS '\0'
    FROM raw_titles)
