SELECT written_day,
       (row_number() OVER (PARTITION BY written_day ORDER BY count(*) DESC, word))::INTEGER AS word_rank,
       word,
       count(*) AS cnt
FROM content_words
WHERE written_at IS NOT NULL
GROUP BY written_day, word
QUALIFY word_rank <= 10
