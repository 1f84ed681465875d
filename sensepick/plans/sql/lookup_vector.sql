SELECT title, feature, doc_id, weight
FROM first_with_title
JOIN tfidf USING (doc_id)
WHERE title IN (SELECT keyword FROM search_requests)
