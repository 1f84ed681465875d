SELECT doc_id, term, ('0x' || left(md5(term), 5))::INT AS feature, count(*) AS n
FROM article_tokens
GROUP BY doc_id, term
