SELECT lower_word AS word, sum(cnt)::BIGINT AS cnt, count(DISTINCT run_id) AS n_runs
FROM valid_lines
GROUP BY lower_word
