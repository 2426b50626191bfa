SELECT run_id, cnt AS freq, count(*) AS n_words
FROM valid_lines
GROUP BY run_id, freq
