WITH routed AS (
    SELECT
        query_id,
        CASE
            WHEN is_same THEN 'disambiguated'
            WHEN NOT is_same THEN 'topic_mismatch'
            WHEN plain.doc_id IS NOT NULL THEN 'direct'
            ELSE 'search'
        END AS route,
        coalesce(winner.doc_id, plain.doc_id) AS doc_id,
        score
    FROM search_requests AS request
    LEFT JOIN disambiguate AS winner USING (query_id)
    LEFT JOIN same_topic USING (query_id)
    LEFT JOIN first_with_title AS plain ON plain.title = request.keyword AND NOT is_ambiguous
)
SELECT
    query_id,
    route,
    doc_id,
    title,
    score,
    if(route IN ('disambiguated', 'direct'), article.url, search.url) AS url
FROM routed
LEFT JOIN article_urls AS article USING (doc_id)
JOIN search_urls(search_log := keywords_as_submissions) AS search ON log_id = query_id
