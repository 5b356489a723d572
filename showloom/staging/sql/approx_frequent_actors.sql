SELECT name AS actor, count(*) AS approx_rows
FROM document_items WHERE dimension = 'casting'
GROUP BY name
HAVING count(*) * 500 >= (SELECT count(*) FROM raw_titles)
