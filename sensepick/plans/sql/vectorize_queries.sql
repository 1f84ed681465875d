SELECT query_id, feature, count(*) * idf AS weight
FROM (
    SELECT query_id, unnest(split(lower(regexp_replace(category, '<[^\n]+?>|[^a-zA-Z]', ' ', 'g')), ' ')) AS term
    FROM search_requests
)
JOIN fit_idf ON feature = ('0x' || left(md5(term), 5))::INT
WHERE idf > 0 AND term != '' AND term NOT IN (SELECT word FROM stop_words)
GROUP BY query_id, feature, idf
