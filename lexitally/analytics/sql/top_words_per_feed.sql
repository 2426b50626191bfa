SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY cnt DESC, word))::INTEGER AS word_rank, word, cnt, n_files
FROM (SELECT feed, word, count(*) AS cnt, count(DISTINCT file_id) AS n_files FROM content_words GROUP BY feed, word)
QUALIFY word_rank <= 20
