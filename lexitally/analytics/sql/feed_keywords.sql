WITH shares AS (
    SELECT feed,
           word,
           cnt,
           (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS rest_cnt,
           cnt / sum(cnt) OVER (PARTITION BY feed) AS p,
           rest_cnt / nullif(sum(cnt) OVER () - sum(cnt) OVER (PARTITION BY feed), 0) AS q,
           (cnt + rest_cnt) / sum(cnt) OVER () AS r
    FROM (SELECT feed, word, count(*) AS cnt FROM words GROUP BY feed, word)
), scored AS (
    SELECT *, 2 * (cnt * ln(p / r) + CASE WHEN rest_cnt > 0 THEN rest_cnt * ln(q / r) ELSE 0 END) AS score
    FROM shares
    WHERE p > q
)
SELECT feed,
       (row_number() OVER (PARTITION BY feed ORDER BY round(score, 6) DESC, word))::INTEGER AS word_rank,
       word,
       cnt,
       rest_cnt,
       score
FROM scored
QUALIFY word_rank <= 20
