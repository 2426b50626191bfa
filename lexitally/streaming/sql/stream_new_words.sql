SELECT word, written_at AS first_written, file_id, byte_offset
FROM words
WHERE written_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY written_at, file_id, byte_offset) = 1
