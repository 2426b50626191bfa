SELECT word,
       (row_number() OVER (PARTITION BY word ORDER BY cnt DESC, next_word))::INTEGER AS choice,
       next_word,
       cnt,
       cnt / sum(cnt) OVER (PARTITION BY word) AS probability
FROM (SELECT word, word_list[pos + 2] AS next_word, count(*) AS cnt FROM words GROUP BY word, next_word)
WHERE next_word IS NOT NULL
QUALIFY choice <= 3
