WITH roles AS (
    SELECT name AS actor, show_id, release_year
    FROM show_names JOIN shows USING (show_id) WHERE dimension = 'casting'),
years AS (
    SELECT actor, active - row_number() OVER career AS run, active - lag(active) OVER career - 1 AS gap
    FROM (SELECT DISTINCT actor, release_year::BIGINT AS active FROM roles WHERE release_year IS NOT NULL)
    WINDOW career AS (PARTITION BY actor ORDER BY active)),
runs AS (
    SELECT actor, max(years) AS streak, max(gap) AS gap
    FROM (SELECT actor, count(*) AS years, max(gap) AS gap FROM years GROUP BY actor, run)
    GROUP BY actor)
SELECT actor, count(DISTINCT show_id) AS num_shows, min(release_year) AS first_year,
       max(release_year) AS last_year, count(DISTINCT release_year) AS active_years,
       coalesce(max(streak), 0) AS longest_streak, coalesce(max(gap), 0) AS longest_break
FROM roles LEFT JOIN runs USING (actor)
GROUP BY actor
