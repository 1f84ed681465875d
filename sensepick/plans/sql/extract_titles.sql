SELECT doc_id, title
FROM article_outlines
