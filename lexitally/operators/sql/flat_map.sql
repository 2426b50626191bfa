-- Words and the gaps between them make up the whole line, so their lengths give the positions.
WITH split AS (
    SELECT *, row_number() OVER () AS row_id, regexp_extract_all(line, '[a-zA-Z0-9]+|[^a-zA-Z0-9]+') AS parts
    FROM text_lines
), pieces AS (
    SELECT row_id, file_id, byte_offset, generate_subscripts(parts, 1) AS place, unnest(parts) AS token
    FROM split
)
SELECT file_id,
       byte_offset,
       (sum(length(token)) OVER (PARTITION BY row_id ORDER BY place) - length(token))::INTEGER AS char_pos,
       token
FROM pieces
QUALIFY regexp_matches(token, '^[A-Z]')
