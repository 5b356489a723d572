SELECT DISTINCT name AS director FROM document_items WHERE dimension = 'directors'
