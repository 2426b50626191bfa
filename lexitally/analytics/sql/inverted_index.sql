SELECT word,
       file_id,
       count(*) AS cnt,
       min(byte_offset) AS first_offset,
       count(*) OVER (PARTITION BY word) AS n_files,
       row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, file_id) AS posting_no
FROM (SELECT DISTINCT file_id, byte_offset, pos, word FROM words)
GROUP BY word, file_id
