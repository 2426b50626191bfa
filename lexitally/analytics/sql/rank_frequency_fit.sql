WITH points AS (
    SELECT feed, ln(count(*)) AS y, ln(row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC)) AS x
    FROM words
    GROUP BY feed, word
)
SELECT feed,
       count(*) AS n_words,
       -covar_pop(y, x) / var_pop(x) AS exponent,
       avg(y) + exponent * avg(x) AS intercept,
       corr(y, x) ^ 2 AS r_squared
FROM points
GROUP BY feed
HAVING min(y) < max(y)
