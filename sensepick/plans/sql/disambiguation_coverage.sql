SELECT
    keyword,
    page_id,
    n_pages,
    count(DISTINCT target) AS n_targets,
    count(DISTINCT target) FILTER (target_doc_id IS NULL) AS n_dangling,
    (SELECT count(*) FROM keyword_senses WHERE keyword = page.keyword) AS n_candidates,
    (SELECT count(*) FROM search_requests WHERE keyword = page.keyword) AS n_requests
FROM keyword_pages AS page
LEFT JOIN explode_links ON doc_id = page_id
GROUP BY keyword, page_id, n_pages
