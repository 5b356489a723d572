SELECT raw_id, rule
FROM (
    SELECT raw_id, unnest([
        if(kind NOT IN ('Movie', 'TV Show'), 'unknown_type', NULL),
        if(unit = '', 'bad_duration', NULL),
        if(kind = 'Movie' AND unit LIKE 'Season%' OR kind = 'TV Show' AND unit = 'min', 'wrong_unit', NULL),
        if(regexp_full_match(rating, ' *[0-9]{1,9} (min|Seasons?) *'), 'duration_in_rating', NULL),
        if(release_year < 1900 OR release_year > year(exported_at), 'implausible_year', NULL),
        if(year(added) < release_year, 'added_before_release', NULL)]) AS rule
    FROM (SELECT *, trim(show_type, ' ') AS kind,
                 regexp_extract(duration, '^ *[0-9]{1,9} (min|Seasons?) *$', 1) AS unit
          FROM documents))
WHERE rule IS NOT NULL
