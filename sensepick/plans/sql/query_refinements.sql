WITH bare AS (
    SELECT keyword, CASE
        WHEN lead(keyword) OVER visit = keyword
            AND epoch_us(lead(submitted_at) OVER visit) - epoch_us(submitted_at) <= 1800e6
        THEN nullif(lead(category) OVER visit, '')
    END AS added
    FROM searches
    WHERE visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY submitted_at, log_id)
    QUALIFY keyword != '' AND category = ''
)
SELECT
    keyword,
    count(*) AS n_bare,
    count(added) AS n_refined,
    first(added ORDER BY n DESC, added) AS top_category
FROM (SELECT *, count(added) OVER (PARTITION BY keyword, added) AS n FROM bare)
GROUP BY keyword
