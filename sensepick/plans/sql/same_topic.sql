SELECT
    query_id,
    doc_id,
    category_topic,
    topic AS article_topic,
    coalesce(category_topic = topic, false) AS is_same
FROM disambiguate
JOIN category_topics USING (query_id)
JOIN predict_topic USING (doc_id)
