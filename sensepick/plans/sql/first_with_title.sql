SELECT title, min(doc_id) AS doc_id, bool_or(is_disambiguation) AS is_ambiguous
FROM article_outlines
WHERE title IS NOT NULL
GROUP BY title
