-- Half the sum of absolute differences, in which the files without the word count with their whole share.
WITH shares AS (
    SELECT word,
           uses,
           uses / sum(uses) OVER (PARTITION BY word) AS observed,
           sum(uses) OVER (PARTITION BY file_id) / sum(uses) OVER () AS expected
    FROM (SELECT file_id, word, count(*) AS uses FROM words GROUP BY file_id, word)
)
SELECT word,
       sum(uses)::BIGINT AS cnt,
       count(*) AS n_files,
       (sum(abs(observed - expected)) + 1 - sum(expected)) / 2 AS clumping
FROM shares
GROUP BY word
