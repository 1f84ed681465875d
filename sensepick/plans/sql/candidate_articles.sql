SELECT query_id, doc_id, title
FROM search_requests
JOIN keyword_senses USING (keyword)
