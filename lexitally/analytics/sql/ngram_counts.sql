SELECT array_to_string(word_list[pos + 1 : pos + n], ' ') AS ngram, n, count(*) AS cnt
FROM (SELECT word_list, pos, unnest([2, 3]) AS n FROM words)
WHERE pos + n <= len(word_list)
GROUP BY ngram, n
HAVING cnt >= 2
