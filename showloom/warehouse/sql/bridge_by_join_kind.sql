WITH items AS (
    SELECT show_id, name AS director FROM document_items
    WHERE dimension = 'directors' AND show_id IS NOT NULL)
SELECT 'inner' AS join_kind, show_id, director_id FROM items JOIN directors USING (director)
UNION SELECT 'left', show_id, director_id FROM items LEFT JOIN directors USING (director)
UNION SELECT 'right', show_id, director_id FROM items RIGHT JOIN directors USING (director)
UNION SELECT 'full', show_id, director_id FROM items FULL JOIN directors USING (director)
