SELECT spelling, mentions,
       first(spelling) OVER (PARTITION BY person ORDER BY mentions DESC, spelling) AS preferred
FROM (SELECT name AS spelling, count(DISTINCT raw_id) AS mentions,
             trim(regexp_replace(lower(strip_accents(name)), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ') AS person
      FROM document_items WHERE dimension IN ('directors', 'casting')
      GROUP BY name)
