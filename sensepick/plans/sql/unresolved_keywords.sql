SELECT
    keyword,
    count(*) AS n_searches,
    count(DISTINCT visitor_id) AS n_visitors,
    max(submitted_at) AS last_at,
    (
        SELECT min(doc_id)
        FROM first_with_title
        WHERE title != keyword
            AND translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                = translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS case_match_doc_id
FROM searches
WHERE keyword != '' AND keyword NOT IN (SELECT keyword FROM answerable_keywords)
GROUP BY keyword
