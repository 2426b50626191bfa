SELECT (row_number() OVER (ORDER BY cnt DESC, word))::INTEGER AS word_rank, word, cnt, cnt / sum(cnt) OVER () AS share
FROM (SELECT word, count(*) AS cnt FROM content_words GROUP BY word)
QUALIFY word_rank <= 100
