SELECT doc_id, feature, sum(n)::BIGINT AS tf
FROM article_terms
GROUP BY doc_id, feature
