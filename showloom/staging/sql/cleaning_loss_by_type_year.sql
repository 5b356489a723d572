SELECT show_type, release_year, count(*) AS titles, count(*) FILTER (lost) AS lost_titles,
       lost_titles / titles AS loss_rate
FROM (
    SELECT trim(d.show_type, ' ') AS show_type, release_year,
           trim(d.show_id, ' ') NOT IN (SELECT show_id FROM clean_titles) AS lost
    FROM documents d WHERE d.show_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trim(d.show_id, ' ') ORDER BY exported_at DESC, raw_id DESC) = 1)
GROUP BY show_type, release_year
