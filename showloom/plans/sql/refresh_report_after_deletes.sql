WITH deleted AS (SELECT target_table, row_key FROM corrections WHERE edit_kind = 'delete')
SELECT g.genres, release_year, count(DISTINCT show_id) AS shows_before,
       count(DISTINCT show_id) FILTER (
           show_id NOT IN (SELECT row_key FROM deleted WHERE target_table = 'shows')
           AND genre_id NOT IN (SELECT row_key FROM deleted WHERE target_table = 'genres')) AS shows_after
FROM rt_show_genres JOIN genres g USING (genre_id) JOIN shows USING (show_id)
GROUP BY g.genres, release_year
