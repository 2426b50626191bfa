SELECT freq, count(*) AS n_words
FROM (SELECT count(*) AS freq FROM tokens GROUP BY upper(token))
GROUP BY freq
