SELECT to_timestamp((floor(epoch(written_at) / 3600) - hours_back) * 3600) AS window_start, word, count(*) AS cnt
FROM (SELECT written_at, word, unnest(range(6)) AS hours_back FROM watched_words WHERE written_at IS NOT NULL)
GROUP BY window_start, word
HAVING cnt >= 3
