SELECT id AS doc_id, topic, log_score
FROM classify
