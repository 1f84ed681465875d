WITH entries AS (
    SELECT keyword, doc_id, feature, weight
    FROM keyword_senses
    JOIN unit_vectors USING (doc_id)
)
SELECT keyword, own.doc_id, other.doc_id AS neighbor_id, sum(own.weight * other.weight) AS score
FROM entries AS own
JOIN entries AS other USING (keyword, feature)
WHERE own.doc_id != other.doc_id
GROUP BY keyword, own.doc_id, other.doc_id
HAVING score >= 0.25
QUALIFY row_number() OVER (PARTITION BY keyword, own.doc_id ORDER BY round(score, 9) DESC, neighbor_id) = 1
