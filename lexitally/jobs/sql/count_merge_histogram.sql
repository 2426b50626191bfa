WITH stored AS (
    SELECT unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM count_lines
), counts AS (
    SELECT translate(split_part(line, chr(9), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           try_cast(regexp_extract(line, '^[^\t]*\t([0-9]+)$', 1) AS BIGINT) AS cnt
    FROM stored
    UNION ALL
    SELECT lower(token), 1 FROM tokens
)
SELECT freq, count(*) AS n_words
FROM (SELECT sum(cnt)::BIGINT AS freq FROM counts WHERE cnt IS NOT NULL GROUP BY word)
GROUP BY freq
