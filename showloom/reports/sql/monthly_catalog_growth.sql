SELECT *, (sum(added) OVER (PARTITION BY show_type ORDER BY added_month))::BIGINT AS running_total,
       (sum(added) OVER (PARTITION BY show_type ORDER BY added_month
                         RANGE INTERVAL 11 MONTHS PRECEDING))::BIGINT AS last_12_months
FROM (SELECT show_type, added_month, count(*) AS added
      FROM (SELECT show_id, show_type, date_trunc('month', min(date_added))::DATE AS added_month
            FROM shows WHERE date_added IS NOT NULL GROUP BY ALL)
      GROUP BY ALL)
