SELECT
    topic,
    ln((count(DISTINCT doc_id) + 1) / sum(count(DISTINCT doc_id) + 1) OVER ()) AS log_prior,
    -ln(sum(weight) + 1048576) AS log_unseen
FROM label_features
GROUP BY topic
