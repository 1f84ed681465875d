WITH dots AS (
    SELECT query_id, doc_id, sum(category.weight * article.weight) AS dot
    FROM candidate_articles
    JOIN vectorize_queries AS category USING (query_id)
    JOIN tfidf AS article USING (doc_id, feature)
    GROUP BY ALL
), categories AS (
    SELECT query_id, sum(weight * weight) AS category_norm2 FROM vectorize_queries GROUP BY ALL
)
SELECT query_id, doc_id, title, dot, norm2 * category_norm2 AS squared_lengths
FROM candidate_articles
JOIN vector_norms USING (doc_id)
LEFT JOIN dots USING (query_id, doc_id)
LEFT JOIN categories USING (query_id)
