SELECT doc_id, source_file, file_pos, text
FROM (SELECT * FROM articles ORDER BY source_file, file_pos LIMIT 600)
WHERE NOT contains(text, '#REDIRECT')
