SELECT DISTINCT log_id, visitor_id, submitted_at, received_at, keyword, category
FROM search_log
JOIN split_query_log USING (log_id)
