SELECT doc_id, feature, tf * idf AS weight
FROM hashed_tf
JOIN fit_idf USING (feature)
WHERE idf > 0
