SELECT DISTINCT log_id, trim(regexp_replace(coalesce(user_input, ''), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS typed
FROM search_log
