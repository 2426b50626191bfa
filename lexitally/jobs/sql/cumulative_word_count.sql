SELECT word, (sum(count(*)) OVER (ORDER BY word))::BIGINT AS running_cnt
FROM (SELECT upper(token) AS word FROM tokens)
GROUP BY word
