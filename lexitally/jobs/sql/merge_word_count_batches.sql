SELECT lower(token) AS word, count(*) AS cnt, min(received_at) AS first_received, max(received_at) AS last_received
FROM tokens
GROUP BY word
