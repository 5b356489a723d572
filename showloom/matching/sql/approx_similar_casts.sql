WITH casts AS (
    SELECT show_id, name, count(*) OVER (PARTITION BY show_id) AS actors
    FROM current_items WHERE dimension = 'casting' QUALIFY actors >= 3)
SELECT a.show_id AS show_a, b.show_id AS show_b, count(*) / (a.actors + b.actors - count(*)) AS similarity
FROM casts a JOIN casts b ON a.name = b.name AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.actors, b.actors
HAVING 5 * count(*) >= 3 * (a.actors + b.actors - count(*))
