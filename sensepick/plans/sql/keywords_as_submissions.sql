SELECT query_id AS log_id, keyword AS user_input
FROM search_requests
