SELECT query_id, keyword, doc_id, title, score
FROM score_candidates
JOIN search_requests USING (query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_id) = 1
