WITH unit_vectors AS (
    SELECT feed, word, cnt / sqrt(sum(cnt * cnt) OVER (PARTITION BY feed)) AS weight
    FROM (SELECT feed, word, count(*) AS cnt FROM content_words GROUP BY feed, word)
)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS shared_words, sum(a.weight * b.weight) AS cosine
FROM unit_vectors AS a JOIN unit_vectors AS b ON a.word = b.word AND a.feed < b.feed
GROUP BY feed_a, feed_b
