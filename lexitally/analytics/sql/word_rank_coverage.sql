SELECT word,
       cnt,
       row_number() OVER by_rank AS word_rank,
       (sum(cnt) OVER by_rank)::BIGINT AS running_cnt,
       sum(cnt) OVER by_rank / sum(cnt) OVER () AS coverage
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
WINDOW by_rank AS (ORDER BY cnt DESC, word)
