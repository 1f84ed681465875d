SELECT
    query_id,
    doc_id,
    title,
    topic,
    score,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id)::INT AS rank
FROM score_candidates
JOIN category_topics USING (query_id)
JOIN predict_topic USING (doc_id)
WHERE topic = category_topic
