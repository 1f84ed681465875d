SELECT
    doc_id,
    coalesce(sum(tf), 0)::BIGINT AS n_tokens,
    count(weight) AS n_features,
    coalesce(sum(weight), 0) AS weight_sum,
    coalesce(sum(weight * weight), 0) AS norm2
FROM drop_redirects
LEFT JOIN hashed_tf USING (doc_id)
LEFT JOIN tfidf USING (doc_id, feature)
GROUP BY doc_id
