WITH counts AS (
    SELECT word, count(*) AS cnt FROM words WHERE NOT regexp_matches(word, '[0-9]') GROUP BY word
), candidates AS (
    SELECT rare.word, known.word AS candidate, known.cnt AS candidate_cnt
    FROM counts rare
    JOIN counts known ON rare.cnt < 5 AND known.cnt >= 5 AND length(rare.word) - length(known.word) BETWEEN -1 AND 1
    WHERE damerau_levenshtein(rare.word, known.word) = 1
)
SELECT word,
       cnt,
       count(candidate) AS n_candidates,
       first(candidate ORDER BY candidate_cnt DESC, candidate) AS suggestion,
       max(candidate_cnt) AS suggestion_cnt
FROM counts LEFT JOIN candidates USING (word)
WHERE cnt < 5
GROUP BY word, cnt
