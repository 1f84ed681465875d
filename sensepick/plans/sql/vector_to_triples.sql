SELECT doc_id, (pos - 1)::INT AS feature, value::DOUBLE AS weight
FROM (
    SELECT vec_id AS doc_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS value
    FROM embeddings
)
WHERE value != 0
