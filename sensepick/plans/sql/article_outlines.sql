SELECT
    doc_id,
    regexp_extract_all(text, '\x27{3}([^\n]*?)\x27{3}', 1)[1] AS title,
    contains(text, 'may refer to:') AS is_disambiguation,
    regexp_extract_all(text, '\[\[([^\]|\n]*)[\]|]', 1) AS targets
FROM drop_redirects
