SELECT word, sum(weight)::BIGINT AS total, count(*) AS n_rows
FROM complete_weights
GROUP BY word
