SELECT doc_id, topic
FROM holdout_split
WHERE split = 'train'
