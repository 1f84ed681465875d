WITH wanted AS (
    SELECT *, count(*) OVER (PARTITION BY query_id) AS n_wanted
    FROM (
        SELECT DISTINCT query_id, unnest(split(lower(regexp_replace(keyword, '<[^\n]+?>|[^a-zA-Z]', ' ', 'g')), ' ')) AS term
        FROM search_requests
        WHERE keyword NOT IN (SELECT keyword FROM answerable_keywords)
    )
    WHERE term != '' AND term NOT IN (SELECT word FROM stop_words)
)
SELECT query_id, doc_id, title
FROM wanted
JOIN article_terms USING (term)
JOIN article_outlines USING (doc_id)
WHERE title IS NOT NULL AND NOT is_disambiguation
GROUP BY query_id, doc_id, title, n_wanted
HAVING count(*) = n_wanted
