SELECT lower(token) AS word, 1::BIGINT AS weight
FROM tokens
