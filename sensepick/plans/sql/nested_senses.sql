WITH RECURSIVE steps AS (
    SELECT DISTINCT page.doc_id AS source, next.doc_id
    FROM (SELECT doc_id, unnest(targets) AS title FROM article_outlines WHERE is_disambiguation) AS page
    JOIN extract_titles AS next USING (title)
), walk (keyword, doc_id, depth) USING KEY (keyword, doc_id) AS (
    SELECT keyword, doc_id, 1 FROM keyword_senses
    UNION ALL
    SELECT DISTINCT walk.keyword, steps.doc_id, walk.depth + 1
    FROM walk
    JOIN steps ON source = walk.doc_id
    ANTI JOIN recurring.walk AS seen ON seen.keyword = walk.keyword AND seen.doc_id = steps.doc_id
)
SELECT keyword, doc_id, title, depth
FROM walk
JOIN article_outlines USING (doc_id)
WHERE NOT is_disambiguation
