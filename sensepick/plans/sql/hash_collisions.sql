SELECT term, feature, count(*) OVER (PARTITION BY feature) AS n_terms, term_df, df AS feature_df
FROM (SELECT term, feature, count(*) AS term_df FROM article_terms GROUP BY ALL)
JOIN fit_idf USING (feature)
QUALIFY n_terms > 1
