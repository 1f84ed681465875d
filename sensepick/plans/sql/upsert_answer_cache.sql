SELECT
    keyword,
    category,
    route,
    doc_id,
    url,
    count(*) AS n_searches,
    min(submitted_at) AS first_at,
    max(submitted_at) AS last_at
FROM resolve_query_log
JOIN searches USING (log_id, keyword, category)
GROUP BY ALL
