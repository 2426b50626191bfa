SELECT file_id, byte_offset, pos, token
FROM tokens
