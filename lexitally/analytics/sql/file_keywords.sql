WITH scored AS (
    SELECT file_id,
           word,
           count(*) AS cnt,
           count(*) * ln((SELECT count(DISTINCT file_id) FROM words) / count(*) OVER (PARTITION BY word)) AS score
    FROM words
    GROUP BY file_id, word
)
SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 8) DESC, word))::INTEGER AS word_rank,
       word,
       cnt,
       score
FROM scored
WHERE score > 0
QUALIFY word_rank <= 5
