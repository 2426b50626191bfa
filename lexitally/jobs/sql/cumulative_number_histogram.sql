WITH totals AS (
    SELECT word, sum(count(*)) OVER (ORDER BY word) AS running_cnt
    FROM (SELECT upper(token) AS word FROM tokens)
    GROUP BY word
), numbers AS (
    SELECT try_cast(field AS INTEGER) AS num
    FROM (SELECT unnest([word, running_cnt::VARCHAR]) AS field FROM totals)
    WHERE regexp_full_match(field, '[0-9]+')
)
SELECT num, (sum(count(*)) OVER (ORDER BY num))::BIGINT AS running_n
FROM numbers
WHERE num IS NOT NULL
GROUP BY num
