WITH counted AS (SELECT *, count(*) OVER (PARTITION BY actor_id) AS n FROM credits)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_shows,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM counted a JOIN counted b ON a.show_id = b.show_id AND a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id, a.n, b.n
HAVING count(*) >= 2
