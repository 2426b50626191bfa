WITH checked AS (
    SELECT *, word < lag(word) OVER (PARTITION BY run_id, cnt IS NULL ORDER BY line_no) AS descends
    FROM parsed_lines
)
SELECT run_id,
       count(*) AS n_lines,
       count(*) - count(cnt) AS n_invalid,
       count(cnt) - count(DISTINCT word) FILTER (cnt IS NOT NULL) AS n_repeated,
       count(cnt) FILTER (descends) AS n_unsorted,
       coalesce(sum(cnt), 0)::BIGINT AS n_tokens,
       n_invalid + n_repeated + n_unsorted = 0 AS is_clean
FROM checked
GROUP BY run_id
