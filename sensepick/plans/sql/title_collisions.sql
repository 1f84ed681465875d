SELECT
    title,
    count(*) AS n_articles,
    count(DISTINCT text) AS n_texts,
    count(*) FILTER (is_disambiguation) AS n_disambiguation,
    min(doc_id) AS first_doc_id
FROM article_outlines
JOIN drop_redirects USING (doc_id)
WHERE title IS NOT NULL
GROUP BY title
HAVING count(*) > 1
