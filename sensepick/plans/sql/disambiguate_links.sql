WITH pairs AS (
    SELECT DISTINCT link.doc_id, target, sense.doc_id AS sense_doc_id, sense.title AS sense_title
    FROM explode_links AS link
    JOIN article_outlines USING (doc_id)
    JOIN keyword_senses AS sense ON keyword = target AND sense.doc_id != link.doc_id
    WHERE NOT is_disambiguation
), scores AS (
    SELECT pairs.*, coalesce(sum(own.weight * other.weight), 0) AS score
    FROM pairs
    LEFT JOIN unit_vectors AS own ON own.doc_id = pairs.doc_id
    LEFT JOIN unit_vectors AS other ON other.doc_id = sense_doc_id AND other.feature = own.feature
    GROUP BY ALL
)
SELECT *
FROM scores
QUALIFY row_number() OVER (PARTITION BY doc_id, target ORDER BY round(score, 9) DESC, sense_doc_id) = 1
