SELECT rating, count(*) AS movies, p25, p50, p75,
       count(*) FILTER (minutes < p25 - 1.5 * (p75 - p25)) AS short_outliers,
       count(*) FILTER (minutes > p75 + 1.5 * (p75 - p25)) AS long_outliers
FROM (SELECT rating, minutes,
             quantile_cont(minutes::DOUBLE, 0.25) OVER (PARTITION BY rating) AS p25,
             quantile_cont(minutes::DOUBLE, 0.5) OVER (PARTITION BY rating) AS p50,
             quantile_cont(minutes::DOUBLE, 0.75) OVER (PARTITION BY rating) AS p75
      FROM movie_minutes WHERE minutes IS NOT NULL)
GROUP BY rating, p25, p50, p75
