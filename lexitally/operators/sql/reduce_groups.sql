SELECT word,
       count(*) AS n_values,
       count(DISTINCT weight) AS n_distinct,
       list(weight ORDER BY weight)[(count(*) + 1) // 2] AS median_weight
FROM complete_weights
GROUP BY word
