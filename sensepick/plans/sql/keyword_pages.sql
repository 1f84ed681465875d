SELECT title AS keyword, min(doc_id) AS page_id, count(*) AS n_pages
FROM article_outlines
WHERE is_disambiguation AND title IS NOT NULL
GROUP BY title
