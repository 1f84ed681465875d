SELECT query_id AS id, feature, weight
FROM search_requests
LEFT JOIN vectorize_queries USING (query_id)
