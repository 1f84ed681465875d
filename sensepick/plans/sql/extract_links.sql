SELECT doc_id, title, targets
FROM article_outlines
