WITH entries AS (
    SELECT id, feature, weight, unnest((SELECT list(topic) FROM topic_priors)) AS topic
    FROM classifier_vectors
), scores AS (
    SELECT
        id,
        topic,
        prior.log_prior + coalesce(sum(weight * coalesce(log_likelihood, prior.log_unseen)), 0) AS score
    FROM entries
    JOIN topic_priors AS prior USING (topic)
    LEFT JOIN fit_topic_classifier USING (topic, feature)
    GROUP BY id, topic, prior.log_prior
), tied AS (
    SELECT * FROM scores QUALIFY score >= max(score) OVER (PARTITION BY id) - 1e-9
)
SELECT id, min(topic) AS topic, arg_min(score, topic) AS log_score
FROM (SELECT DISTINCT id FROM classifier_vectors)
LEFT JOIN tied USING (id)
GROUP BY id
