SELECT regexp_replace(upper(token), '[0-9]+', '#', 'g') AS word, count(*) AS cnt
FROM tokens
WHERE length(word) >= 3
GROUP BY word
