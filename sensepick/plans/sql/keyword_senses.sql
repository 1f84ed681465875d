SELECT DISTINCT keyword, sense.doc_id, title
FROM keyword_pages
JOIN explode_links AS link ON link.doc_id = page_id
JOIN extract_titles AS sense ON title = target
