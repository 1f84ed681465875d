SELECT
    log_id,
    '/wiki/Special:Search?search='
        || replace(replace(replace(url_encode(typed), '%20', '+'), '~', '%7E'), '%2A', '*')
        || '&go=Go' AS url
FROM typed_searches
