WITH weights AS (
    SELECT topic, term, sum(n) * idf AS weight
    FROM article_terms
    JOIN predict_topic USING (doc_id)
    JOIN fit_idf USING (feature)
    WHERE idf > 0
    GROUP BY topic, term, idf
)
SELECT
    topic,
    row_number() OVER (PARTITION BY topic ORDER BY round(weight, 6) DESC, term)::INT AS rank,
    term,
    weight,
    n_articles
FROM weights
JOIN (SELECT topic, count(*) AS n_articles FROM predict_topic GROUP BY topic) USING (topic)
QUALIFY rank <= 10
