WITH fields AS (
    SELECT unnest(['show_id', 'show_type', 'title', 'director', 'cast_list', 'country', 'date_added',
                   'release_year', 'rating', 'duration', 'listed_in', 'description']) AS field_name,
           unnest(range(12)) AS i),
counts AS (
    SELECT i, value, count(*) AS n,
           value NOT IN ('{"$numberDouble": "NaN"}', '{"$numberDouble":"NaN"}') AS present
    FROM (SELECT unnest([show_id, show_type, title, director, cast_list, country, date_added,
                         release_year::VARCHAR, rating, duration, listed_in, description]) AS value,
                 unnest(range(12)) AS i
          FROM raw_titles)
    GROUP BY ALL)
SELECT field_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (NOT present), 0)::BIGINT AS marker_rows,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(*) FILTER (present) AS distinct_values,
       (max(length(value)) FILTER (present))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (present) AS top_value,
       coalesce(max(n) FILTER (present), 0) AS top_rows
FROM fields LEFT JOIN counts USING (i)
GROUP BY field_name
