SELECT snapshot_month, rating, count(*) AS num_shows
FROM (
    SELECT snapshot_month, show_id, last(rating ORDER BY exported_at, raw_id) AS rating
    FROM (SELECT DISTINCT date_trunc('month', exported_at)::DATE AS snapshot_month FROM clean_titles)
    JOIN clean_titles ON date_trunc('month', exported_at) <= snapshot_month
    GROUP BY ALL)
GROUP BY ALL
