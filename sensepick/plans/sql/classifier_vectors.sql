-- What `classify` is applied to unless it is given other vectors. An empty vector is one null entry.
SELECT doc_id AS id, feature, weight
FROM drop_redirects
LEFT JOIN tfidf USING (doc_id)
