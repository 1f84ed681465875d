SELECT doc_id, feature, weight / sqrt(norm2) AS weight
FROM tfidf
JOIN vector_norms USING (doc_id)
