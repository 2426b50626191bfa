SELECT num, count(*) AS n_rows, (sum(count(*)) OVER (ORDER BY num))::BIGINT AS running_n
FROM number_tokens
WHERE num IS NOT NULL
GROUP BY num
