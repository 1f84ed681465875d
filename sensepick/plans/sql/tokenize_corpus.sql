SELECT doc_id, coalesce(list(term ORDER BY pos) FILTER (term IS NOT NULL), []) AS tokens
FROM drop_redirects
LEFT JOIN article_tokens USING (doc_id)
GROUP BY doc_id
