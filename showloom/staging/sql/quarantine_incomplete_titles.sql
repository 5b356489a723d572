SELECT raw_id, show_id,
       list_where(['show_id', 'show_type', 'title', 'director', 'cast_list', 'country', 'date_added',
                   'release_year', 'rating', 'duration', 'listed_in', 'description'],
                  [value IS NULL
                   FOR value IN [show_id, show_type, title, director, cast_list, country, date_added,
                                 release_year::VARCHAR, rating, duration, listed_in, description]]
       ) AS missing_fields,
       date_added IS NOT NULL AND added IS NULL AS bad_date
FROM documents ANTI JOIN complete_documents USING (raw_id)
