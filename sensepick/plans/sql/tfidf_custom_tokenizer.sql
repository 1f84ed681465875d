WITH corpus AS (
    SELECT doc_id, text FROM documents WHERE NOT contains(text, '#REDIRECT')
), counts AS (
    SELECT doc_id, ('0x' || left(md5(lower(word)), 5))::INT AS feature, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM corpus)
    GROUP BY ALL
)
SELECT doc_id, feature, tf * ln((n + 1) / (df + 1)) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY feature) AS df, (SELECT count(*) FROM corpus) AS n FROM counts)
WHERE df >= 2 AND df < n
