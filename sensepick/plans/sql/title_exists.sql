SELECT query_id, title IS NOT NULL AS has_title, coalesce(is_ambiguous, false) AS is_ambiguous
FROM search_requests
LEFT JOIN first_with_title ON title = keyword
