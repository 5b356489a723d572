WITH winners AS (
    SELECT row_key, field_name, last(new_value ORDER BY made_at, correction_id) AS value
    FROM corrections
    WHERE target_table = 'shows' AND edit_kind = 'set'
      AND (field_name IN ('title', 'rating', 'duration', 'description')
           OR field_name = 'release_year' AND regexp_full_match(coalesce(new_value, '0'), '[0-9]{1,9}'))
    GROUP BY ALL),
edits AS (
    SELECT row_key AS show_id, map_from_entries(list((field_name, value))) AS edit FROM winners GROUP BY ALL)
SELECT show_id, show_type,
       if(map_contains(edit, 'title'), edit['title'], title) AS title,
       if(map_contains(edit, 'release_year'), edit['release_year']::INT, release_year) AS release_year,
       date_added,
       if(map_contains(edit, 'rating'), edit['rating'], rating) AS rating,
       if(map_contains(edit, 'duration'), edit['duration'], duration) AS duration,
       if(map_contains(edit, 'description'), edit['description'], description) AS description,
       coalesce(cardinality(edit), 0)::INT AS fields_set
FROM shows LEFT JOIN edits USING (show_id)
