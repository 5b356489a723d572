SELECT DISTINCT name AS person, sha256(name) AS person_key
FROM document_items WHERE dimension IN ('directors', 'casting')
