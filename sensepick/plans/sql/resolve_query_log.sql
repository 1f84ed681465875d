SELECT
    log_id,
    make_timestamp(epoch_us(submitted_at))::DATE AS search_date,
    keyword,
    category,
    route,
    doc_id,
    score,
    url
FROM searches
JOIN resolve_queries(search_requests := searches_as_requests) ON query_id = log_id
