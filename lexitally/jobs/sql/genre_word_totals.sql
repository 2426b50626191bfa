SELECT genre, upper(token) AS word, count(*) AS cnt, count(DISTINCT file_id) AS n_shards
FROM tokens JOIN file_genres USING (file_id)
WHERE genre IS NOT NULL
GROUP BY genre, word
