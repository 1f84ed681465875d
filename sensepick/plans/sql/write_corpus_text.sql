SELECT regexp_replace(text, '[\r\n]', ' ', 'g') AS line
FROM drop_redirects
