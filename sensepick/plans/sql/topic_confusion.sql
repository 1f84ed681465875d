SELECT
    labelled.topic,
    predicted.topic AS predicted_topic,
    count(*) AS n_articles,
    count(*) / sum(count(*)) OVER (PARTITION BY labelled.topic) AS share_of_topic,
    count(*) / sum(count(*)) OVER (PARTITION BY predicted.topic) AS share_of_predicted
FROM (SELECT DISTINCT doc_id, topic FROM label_features) AS labelled
JOIN predict_topic AS predicted USING (doc_id)
GROUP BY labelled.topic, predicted.topic
