SELECT ['feed_day', 'feed', 'day', 'all'][grouping(feed, written_day) + 1] AS grain,
       feed,
       written_day,
       count(*) AS n_tokens,
       count(DISTINCT word) AS n_words
FROM words
GROUP BY CUBE (feed, written_day)
HAVING n_tokens > 0
