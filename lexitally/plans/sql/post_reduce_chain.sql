SELECT count(*) AS freq, upper(token) AS word
FROM tokens
WHERE regexp_matches(token, '[a-zA-Z]')
GROUP BY word
HAVING freq >= 5
