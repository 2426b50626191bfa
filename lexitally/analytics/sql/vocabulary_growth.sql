WITH dated AS (
    SELECT written_day, word, min(written_day) OVER (PARTITION BY word) AS first_day
    FROM words
    WHERE written_at IS NOT NULL
), daily AS (
    SELECT written_day, count(*) AS n_tokens, count(DISTINCT word) FILTER (first_day = written_day) AS new_words
    FROM dated
    GROUP BY written_day
)
SELECT *, (sum(n_tokens) OVER so_far)::BIGINT AS total_tokens, (sum(new_words) OVER so_far)::BIGINT AS total_words
FROM daily
WINDOW so_far AS (ORDER BY written_day)
