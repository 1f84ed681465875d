SELECT *, doc_id IN (SELECT doc_id FROM article_edits) AS was_edited
FROM title_vectors(articles := merge_article_edits)
