SELECT
    doc_id,
    row_number() OVER (PARTITION BY doc_id ORDER BY round(n * idf, 9) DESC, term)::INT AS rank,
    term,
    n * idf AS weight
FROM article_terms
JOIN fit_idf USING (feature)
WHERE idf > 0
QUALIFY rank <= 5
