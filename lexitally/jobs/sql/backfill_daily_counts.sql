SELECT written_day, word, count(*) AS cnt, count(*) FILTER (is_late) AS late_cnt
FROM words
WHERE written_at IS NOT NULL
GROUP BY written_day, word
