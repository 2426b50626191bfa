SELECT file_id,
       byte_offset,
       len(token_list)::INTEGER AS n_tokens,
       coalesce(array_to_string(token_list, '|'), '') AS tokens
FROM token_lists
