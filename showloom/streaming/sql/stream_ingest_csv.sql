SELECT file_name, count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'quarantined') AS quarantined, count(*) FILTER (verdict = 'skipped') AS skipped
FROM parsed_records GROUP BY file_name
