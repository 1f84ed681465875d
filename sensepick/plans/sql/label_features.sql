SELECT doc_id, feature, topic, weight
FROM tfidf
JOIN topic_labels USING (doc_id)
WHERE topic IS NOT NULL
