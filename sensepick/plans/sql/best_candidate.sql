WITH tied AS (
    SELECT query_id, doc_id, title, coalesce(dot / squared_lengths, 0) AS score
    FROM candidate_products
    QUALIFY score >= max(score) OVER (PARTITION BY query_id) * (1 - 1e-9)
)
SELECT tied.*, cosine.doc_id AS cosine_doc_id, tied.doc_id != cosine.doc_id AS differs
FROM tied
JOIN disambiguate AS cosine USING (query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY tied.doc_id) = 1
