SELECT id AS query_id, topic AS category_topic
FROM classify(classifier_vectors := category_vectors)
