SELECT doc_id, pos, term
FROM (
    SELECT doc_id, generate_subscripts(words, 1) AS pos, unnest(words) AS term
    FROM (
        SELECT doc_id, split(lower(regexp_replace(text, '<[^\n]+?>|[^a-zA-Z]', ' ', 'g')), ' ') AS words
        FROM drop_redirects
    )
)
WHERE term != '' AND term NOT IN (SELECT word FROM stop_words)
