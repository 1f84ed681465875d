SELECT
    log_id,
    if(contains(typed, ' in '), regexp_extract(typed, '^(.*) in (.*)$', 1), typed) AS keyword,
    regexp_extract(typed, '^(.*) in (.*)$', 2) AS category
FROM typed_searches
