SELECT table_name AS export_name, header, row_count, null_cells, text_length FROM table_totals
UNION ALL
SELECT 'mat_view_all_join',
       'show_id,show_type,title,release_year,date_added,rating,duration,description,director,actor,country,genres',
       count(*),
       coalesce(sum(7 - list_count([show_type, title, release_year::VARCHAR, date_added::VARCHAR, rating,
                                    duration, description])), 0)::BIGINT,
       coalesce(sum(length(concat(show_id, show_type, title, rating, duration, description, director, actor,
                                  country, genres))), 0)::BIGINT
FROM all_join
