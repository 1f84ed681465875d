SELECT doc_id, text, edit_id
FROM (
    SELECT *
    FROM article_edits
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
WHERE edit_kind != 'delete'
UNION ALL
SELECT doc_id, text, NULL
FROM articles
WHERE doc_id NOT IN (SELECT doc_id FROM article_edits)
