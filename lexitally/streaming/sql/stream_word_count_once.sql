SELECT word, count(DISTINCT (file_id, byte_offset, pos)) AS cnt, count(DISTINCT (file_id, byte_offset)) AS n_lines
FROM words
GROUP BY word
