SELECT 'idf' AS component, count(*) AS n_entries, coalesce(sum(idf), 0) AS total FROM fit_idf
UNION ALL
SELECT 'vectors', count(*), coalesce(sum(weight), 0) FROM tfidf
UNION ALL
SELECT 'titles', count(*), coalesce(sum(norm2), 0) FROM title_vectors
UNION ALL
SELECT 'links', count(*), coalesce(sum(pos), 0) FROM explode_links JOIN disambiguation_pages USING (doc_id)
UNION ALL
SELECT 'topics', count(*), coalesce(sum(log_prior), 0) FROM topic_priors
UNION ALL
SELECT 'topic_features', count(*), coalesce(sum(log_likelihood), 0) FROM fit_topic_classifier
