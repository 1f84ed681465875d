WITH ordinary_links AS (
    SELECT DISTINCT doc_id AS source, target
    FROM explode_links
    JOIN article_outlines USING (doc_id)
    WHERE NOT is_disambiguation
)
SELECT keyword, doc_id, title, count(source) AS support, count(*) OVER (PARTITION BY keyword) AS n_candidates
FROM keyword_senses
LEFT JOIN ordinary_links ON target = title AND source != doc_id
GROUP BY keyword, doc_id, title
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(source) DESC, doc_id) = 1
