SELECT feed, freq, count(*) AS n_words
FROM (SELECT feed, count(*) AS freq FROM tokens GROUP BY feed, lower(token))
GROUP BY feed, freq
