WITH RECURSIVE totals AS (
    SELECT word, count(*) AS total FROM words GROUP BY word
), pairs AS (
    SELECT unnest([word, word_list[pos + 2]]) AS word_a, unnest([word_list[pos + 2], word]) AS word_b FROM words
), links AS (
    SELECT word_a, word_b
    FROM pairs JOIN totals AS a ON a.word = word_a JOIN totals AS b ON b.word = word_b
    WHERE word_a <> word_b
    GROUP BY word_a, word_b, a.total, b.total
    HAVING count(*) >= 3 AND 20 * count(*) >= greatest(a.total, b.total)
), reachable AS (
    SELECT word_a AS word, word_b AS other FROM links
    UNION
    SELECT word, word_b FROM reachable JOIN links ON other = word_a
)
SELECT word, min(other) AS group_word, count(*) AS group_size
FROM reachable
GROUP BY word
