SELECT
    query_id,
    CASE
        WHEN old.doc_id IS NULL THEN 'gained'
        WHEN new.doc_id IS NULL THEN 'lost'
        ELSE 'switched'
    END AS change_kind,
    old.doc_id AS old_doc_id,
    old.score AS old_score,
    new.doc_id AS new_doc_id,
    new.score AS new_score
FROM disambiguate AS old
FULL JOIN disambiguate(articles := merge_article_edits) AS new USING (query_id)
WHERE old.doc_id IS DISTINCT FROM new.doc_id
