SELECT doc_id, title, count(feature) AS n_features, coalesce(sum(weight * weight), 0) AS norm2
FROM extract_titles
LEFT JOIN tfidf USING (doc_id)
GROUP BY doc_id, title
