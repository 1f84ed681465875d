SELECT
    source_file,
    count(*) AS n_rows,
    count(*) FILTER (class = 'null') AS n_null,
    count(*) FILTER (class = 'redirect') AS n_redirect,
    count(*) FILTER (class = 'no_tokens') AS n_no_tokens,
    count(*) FILTER (class = 'untitled') AS n_untitled,
    count(*) FILTER (class = 'disambiguation') AS n_disambiguation,
    count(*) FILTER (class = 'ordinary') AS n_ordinary
FROM (
    SELECT source_file, CASE
        WHEN text IS NULL THEN 'null'
        WHEN contains(text, '#REDIRECT') THEN 'redirect'
        WHEN doc_id NOT IN (SELECT doc_id FROM article_tokens) THEN 'no_tokens'
        WHEN title IS NULL THEN 'untitled'
        WHEN is_disambiguation THEN 'disambiguation'
        ELSE 'ordinary'
    END AS class
    FROM articles
    LEFT JOIN article_outlines USING (doc_id)
)
GROUP BY source_file
