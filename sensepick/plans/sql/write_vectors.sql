SELECT
    doc_id,
    1048576 AS width,
    coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS features,
    coalesce(list(weight ORDER BY feature) FILTER (feature IS NOT NULL), []) AS weights
FROM drop_redirects
LEFT JOIN tfidf USING (doc_id)
GROUP BY doc_id
