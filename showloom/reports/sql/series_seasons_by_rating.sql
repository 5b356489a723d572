SELECT rating, count(*) AS series,
       ((200 * sum(seasons) + count(*)) // (2 * count(*)))::BIGINT / 100 AS avg_seasons,
       max(seasons) AS max_seasons, avg((seasons > 1)::INT) AS renewed_share
FROM (SELECT rating,
             max(try_cast(regexp_extract(duration, '^([0-9]{1,9}) Seasons?$', 1) AS INT)) AS seasons
      FROM shows WHERE show_type = 'TV Show'
      GROUP BY show_id, rating)
WHERE seasons IS NOT NULL
GROUP BY rating
