WITH steps AS (
    SELECT run_id AS new_run, lag(run_id) OVER (ORDER BY run_id) AS old_run
    FROM (SELECT DISTINCT run_id FROM count_lines)
    QUALIFY old_run IS NOT NULL
), counts AS (
    SELECT run_id, lower_word AS word, sum(cnt)::BIGINT AS cnt FROM valid_lines GROUP BY run_id, lower_word
), earlier AS (
    SELECT new_run, word, cnt FROM counts JOIN steps ON run_id = old_run
), later AS (
    SELECT new_run, word, cnt FROM counts JOIN steps ON run_id = new_run
)
SELECT new_run AS run_id, word, coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt
FROM earlier FULL JOIN later USING (new_run, word)
WHERE old_cnt <> new_cnt
