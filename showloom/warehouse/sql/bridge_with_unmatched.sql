SELECT show_id, actor, actor_id
FROM (SELECT DISTINCT show_id, name AS actor FROM document_items
      WHERE dimension = 'casting' AND show_id IS NOT NULL)
LEFT JOIN casting USING (actor)
