SELECT DISTINCT
    doc_id,
    topic,
    if(('0x' || left(md5('0:' || doc_id), 8))::BIGINT / 4294967296 < 0.6, 'train', 'test') AS split
FROM label_features
