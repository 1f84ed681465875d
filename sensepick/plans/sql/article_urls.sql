SELECT doc_id, title, '/wiki/' || replace(replace(replace(escaped, '%20', '_'), '~', '%7E'), '%2A', '*') AS url
FROM (
    SELECT *, url_encode(trim(regexp_replace(title, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')) AS escaped
    FROM extract_titles
    WHERE title IS NOT NULL
)
