SELECT query_id, pos, page_id, target
FROM search_requests
JOIN keyword_pages USING (keyword)
JOIN explode_links ON doc_id = page_id
