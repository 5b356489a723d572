WITH arrived AS (
    SELECT show_id, show_type, title, release_year, date_added, rating, duration, description
    FROM current_titles),
stored AS (SELECT show_id, count(*) AS n FROM shows GROUP BY ALL)
SELECT arrived.*,
       CASE WHEN n IS NULL THEN 'inserted'
            WHEN n = 1 AND show_id IN (SELECT show_id FROM (FROM arrived INTERSECT FROM shows)) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM arrived LEFT JOIN stored USING (show_id)
UNION ALL
SELECT *, 'kept' FROM shows ANTI JOIN arrived USING (show_id)
