SELECT doc_id, (pos - 1)::INT AS topic
FROM (
    SELECT vec_id AS doc_id, generate_subscripts(embedding, 1) AS pos, unnest(embedding) AS value
    FROM embeddings
)
WHERE NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY value DESC, pos) = 1
