SELECT
    count(*) AS n_labelled,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'test' AND predicted.topic = labelled.topic) AS n_correct,
    n_correct / nullif(n_test, 0) AS accuracy
FROM holdout_split AS labelled
JOIN predict_topic(topic_labels := training_labels) AS predicted USING (doc_id)
