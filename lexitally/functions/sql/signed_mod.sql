SELECT word, weight, weight % 10 AS remainder
FROM weighted_tokens
