SELECT
    feature,
    count(*) AS df,
    if(count(*) >= 2, ln(((SELECT count(*) FROM drop_redirects) + 1) / (count(*) + 1)), 0) AS idf
FROM hashed_tf
GROUP BY feature
