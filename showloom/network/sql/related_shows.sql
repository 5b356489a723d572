SELECT a.show_id, (row_number() OVER (PARTITION BY a.show_id ORDER BY count(*) DESC, b.show_id))::INT AS place,
       b.show_id AS related_show_id, count(*) AS shared_actors
FROM credits a JOIN credits b ON a.actor_id = b.actor_id AND a.show_id <> b.show_id
GROUP BY a.show_id, b.show_id
HAVING count(*) >= 2
QUALIFY place <= 5
