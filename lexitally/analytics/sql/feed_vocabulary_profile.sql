WITH shares AS (
    SELECT feed, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS p FROM words GROUP BY feed, word
), feeds AS (
    SELECT feed, count(line) AS n_lines FROM text_lines GROUP BY feed
)
SELECT feeds.feed,
       n_lines,
       coalesce(sum(cnt), 0)::BIGINT AS n_tokens,
       count(cnt) AS n_words,
       count(*) FILTER (cnt = 1) AS n_once,
       sum(p * log2(1 / p)) AS entropy_bits
FROM feeds LEFT JOIN shares ON feeds.feed IS NOT DISTINCT FROM shares.feed
GROUP BY feeds.feed, n_lines
