SELECT num, count(*) AS n_rows
FROM number_tokens
GROUP BY num
