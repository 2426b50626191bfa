SELECT file_id, upper(token) AS word, count(*) AS cnt
FROM tokens
GROUP BY file_id, word
