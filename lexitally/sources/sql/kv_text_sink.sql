SELECT word, weight
FROM complete_weights
WHERE NOT regexp_matches(word, '[\t\r\n]')
