WITH pairs AS (
    SELECT least(word, other) AS word_a, greatest(word, other) AS word_b, count(*) AS cnt
    FROM (SELECT word, unnest(word_list[pos + 2 : pos + 4]) AS other FROM words)
    WHERE word <> other
    GROUP BY word_a, word_b
), totals AS (
    SELECT word, sum(cnt) AS total FROM (SELECT unnest([word_a, word_b]) AS word, cnt FROM pairs) GROUP BY word
)
SELECT word_a, word_b, cnt, 2 * (SELECT sum(cnt) FROM pairs) * cnt / (a.total * b.total) AS lift
FROM pairs JOIN totals AS a ON a.word = word_a JOIN totals AS b ON b.word = word_b
WHERE cnt >= 5
