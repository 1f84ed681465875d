SELECT topic, feature, log_prior, ln(sum(weight) + 1) + log_unseen AS log_likelihood, log_unseen
FROM label_features
JOIN topic_priors USING (topic)
GROUP BY topic, feature, log_prior, log_unseen
