SELECT doc_id, norm2
FROM title_vectors
