SELECT DISTINCT file_id,
       byte_offset,
       pos,
       word,
       coalesce(array_to_string(word_list[greatest(pos - 2, 1) : pos], ' '), '') AS left_words,
       coalesce(array_to_string(word_list[pos + 2 : pos + 4], ' '), '') AS right_words
FROM watched_words
