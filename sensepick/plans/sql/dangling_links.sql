SELECT
    target,
    count(*) AS n_links,
    count(DISTINCT doc_id) AS n_articles,
    count(DISTINCT doc_id) FILTER (is_disambiguation) AS n_disambiguation
FROM explode_links
JOIN article_outlines USING (doc_id)
WHERE target_doc_id IS NULL
GROUP BY target
