SELECT dimension, name,
       printf(CASE dimension WHEN 'directors' THEN 'dt%05d' WHEN 'casting' THEN 'dt%06d' ELSE 'dt%03d' END,
              row_number() OVER (PARTITION BY dimension ORDER BY name) - 1) AS member_id
FROM (SELECT DISTINCT dimension, name FROM current_items)
