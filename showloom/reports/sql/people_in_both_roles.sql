SELECT name AS person, count(*) FILTER (dimension = 'directors') AS directed,
       count(*) FILTER (dimension = 'casting') AS acted, count(*) - count(DISTINCT show_id) AS self_directed
FROM show_names WHERE dimension IN ('directors', 'casting')
GROUP BY name
HAVING directed > 0 AND acted > 0
