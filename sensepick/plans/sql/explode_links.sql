SELECT link.doc_id, (pos - 1)::INT AS pos, target, page.doc_id AS target_doc_id
FROM (
    SELECT doc_id, generate_subscripts(targets, 1) AS pos, unnest(targets) AS target
    FROM extract_links
) AS link
LEFT JOIN first_with_title AS page ON title = target
