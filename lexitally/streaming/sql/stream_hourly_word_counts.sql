SELECT to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start, word, count(*) AS cnt
FROM words
WHERE NOT is_late
GROUP BY hour_start, word
