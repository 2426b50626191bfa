WITH counts AS (
    SELECT written_day, word, count(*) AS cnt FROM words WHERE written_at IS NOT NULL GROUP BY written_day, word
), compared AS (
    SELECT *,
           (SELECT coalesce(sum(cnt), 0)::BIGINT FROM counts
            WHERE word = today.word AND today.written_day - written_day BETWEEN 1 AND 7) AS prior_cnt,
           (SELECT sum(cnt) FROM counts WHERE written_day = today.written_day) AS day_tokens,
           (SELECT sum(cnt) FROM counts WHERE today.written_day - written_day BETWEEN 1 AND 7) AS prior_tokens
    FROM counts AS today
    WHERE cnt >= 5
)
SELECT written_day, word, cnt, prior_cnt, (cnt * prior_tokens) / (day_tokens * (prior_cnt + 1)) AS lift
FROM compared
WHERE lift >= 3
