SELECT word, first(weight ORDER BY abs(weight::HUGEINT) DESC, weight DESC) AS strongest_weight, count(*) AS n_values
FROM complete_weights
GROUP BY word
