SELECT n_files, count(*) AS n_words, sum(cnt)::BIGINT AS n_tokens
FROM (SELECT count(DISTINCT file_id) AS n_files, count(*) AS cnt FROM words GROUP BY word)
GROUP BY n_files
