SELECT *, printf('dt%05d', ordinal) AS ordinal_key
FROM (SELECT raw_id, director, row_number() OVER (PARTITION BY director ORDER BY raw_id) AS ordinal
      FROM documents)
