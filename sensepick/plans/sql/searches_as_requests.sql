SELECT log_id AS query_id, keyword, category
FROM split_query_log
