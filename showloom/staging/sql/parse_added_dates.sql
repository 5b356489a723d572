SELECT raw_id, added AS date_added,
       CASE WHEN d.date_added IS NULL THEN 'missing' WHEN added IS NULL THEN 'invalid' ELSE 'parsed'
       END AS status
FROM documents d
