SELECT query_id, doc_id, title, coalesce(dot / squared_lengths, 0) AS score
FROM candidate_products
