SELECT word, (sum(sum(weight)) OVER (ORDER BY word))::BIGINT AS running_sum
FROM complete_weights
GROUP BY word
