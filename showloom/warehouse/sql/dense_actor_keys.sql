SELECT *, printf('dt%06d', key_number) AS actor_id
FROM (SELECT name AS actor, row_number() OVER (ORDER BY name) - 1 AS key_number
      FROM document_items WHERE dimension = 'casting' GROUP BY name)
