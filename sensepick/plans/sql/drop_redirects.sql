SELECT doc_id, text
FROM articles
WHERE NOT contains(text, '#REDIRECT')
