SELECT file_id, byte_offset, try_cast(word AS INTEGER) AS num
FROM words
WHERE regexp_full_match(word, '[0-9]+') AND num IS NOT NULL
