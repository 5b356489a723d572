SELECT show_id,
       CASE WHEN stored_rows = 0 THEN 'only_staged' WHEN NOT staged THEN 'only_stored'
            WHEN differing = [] THEN 'equal' ELSE 'different' END AS status,
       if(status = 'different', differing, []) AS differing_columns, stored_rows
FROM (
    SELECT show_id, count(s.show_id) AS stored_rows, count(t.show_id) > 0 AS staged,
           list_where(['show_type', 'title', 'release_year', 'date_added', 'rating', 'duration', 'description'],
                      [bool_or(s.show_type IS DISTINCT FROM t.show_type),
                       bool_or(s.title IS DISTINCT FROM t.title),
                       bool_or(s.release_year IS DISTINCT FROM t.release_year),
                       bool_or(s.date_added IS DISTINCT FROM t.date_added),
                       bool_or(s.rating IS DISTINCT FROM t.rating),
                       bool_or(s.duration IS DISTINCT FROM t.duration),
                       bool_or(s.description IS DISTINCT FROM t.description)]) AS differing
    FROM current_titles t FULL JOIN shows s USING (show_id)
    GROUP BY ALL)
