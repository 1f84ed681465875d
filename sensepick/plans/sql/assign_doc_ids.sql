SELECT doc_id, row_number() OVER (ORDER BY source_file, file_pos) - 1 AS row_index
FROM articles
WHERE NOT contains(text, '#REDIRECT')
