SELECT doc_id, title, text
FROM article_outlines
JOIN drop_redirects USING (doc_id)
WHERE is_disambiguation
