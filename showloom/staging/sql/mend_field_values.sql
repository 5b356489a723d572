WITH read AS (
    SELECT r.*, d.added, d.duration IS NULL AS lacks_duration,
           regexp_full_match(r.rating, ' *[0-9]{1,9} (min|Seasons?) *') AS rating_is_length,
           regexp_extract(r.duration, '^ *([0-9]{1,4}(\.[0-9]{1,4})?) ?min *$', 1) AS minutes,
           coalesce(
               try_strptime(regexp_extract(r.date_added, '^ *([A-Za-z]+ [0-9]{1,2}, [0-9]{4}) ', 1),
                            ['%B %-d, %Y', '%b %-d, %Y']),
               try_strptime(trim(r.date_added, ' '), ['%Y-%m-%d', '%-d %B %Y'])) AS meant
    FROM raw_titles r JOIN documents d USING (raw_id)),
changes(raw_id, field_name, found, mended) AS (
    SELECT raw_id, 'show_type', show_type, proper
    FROM read JOIN (VALUES ('Movie'), ('TV Show')) types(proper)
      ON lower(trim(show_type, ' ')) = lower(proper) AND trim(show_type, ' ') <> proper
    UNION ALL
    SELECT raw_id, 'date_added', date_added, strftime(meant, '%B %-d, %Y')
    FROM read WHERE added IS NULL AND year(meant) > 0
    UNION ALL
    SELECT raw_id, 'rating', rating, 'Unrated' FROM read WHERE rating_is_length
    UNION ALL
    SELECT raw_id, 'duration', duration, trim(rating, ' ')
    FROM read WHERE rating_is_length AND lacks_duration
    UNION ALL
    SELECT raw_id, 'duration', duration, round(minutes::DECIMAL(8, 4))::INT || ' min'
    FROM read WHERE minutes <> '' AND NOT regexp_full_match(duration, ' *[0-9]+ min *'))
SELECT * FROM changes
