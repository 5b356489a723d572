WITH deliveries AS (
    SELECT *, lag(fields) OVER (PARTITION BY show_id ORDER BY exported_at, raw_id) AS earlier
    FROM (SELECT trim(show_id, ' ') AS show_id, raw_id, exported_at,
                 [trim(value, ' ')
                  FOR value IN [show_type, title, director, cast_list, country, date_added,
                                release_year::VARCHAR, rating, duration, listed_in, description]] AS fields
          FROM complete_documents))
SELECT show_id, (row_number() OVER history)::INT AS version, raw_id, exported_at AS valid_from,
       lead(exported_at) OVER history AS valid_to,
       [name FOR name, i IN ['show_type', 'title', 'director', 'cast_list', 'country', 'date_added',
                             'release_year', 'rating', 'duration', 'listed_in', 'description']
        IF fields[i] <> earlier[i]] AS changed_fields
FROM deliveries
WHERE fields IS DISTINCT FROM earlier
WINDOW history AS (PARTITION BY show_id ORDER BY exported_at, raw_id)
