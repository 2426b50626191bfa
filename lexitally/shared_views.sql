-- Views that the statements in the packages' sql folders may use.
WITH token_lists AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_matches(line, '[a-zA-Z0-9]')
                THEN regexp_split_to_array(regexp_replace(line, '[^a-zA-Z0-9]+$', ''), '[^a-zA-Z0-9]')
                ELSE []
           END AS token_list
    FROM text_lines
), tokens AS NOT MATERIALIZED (
    SELECT * EXCLUDE (line, token_list),
           (generate_subscripts(token_list, 1) - 1)::INTEGER AS pos,
           unnest(token_list) AS token
    FROM token_lists
), word_lists AS NOT MATERIALIZED (
    SELECT *,
           make_timestamp(epoch_us(written_at))::DATE AS written_day,
           epoch_us(received_at) - epoch_us(written_at) > 3600000000 AS is_late,
           [lower(spelling) FOR spelling IN regexp_extract_all(line, '[a-zA-Z0-9]+')] AS word_list
    FROM text_lines
), words AS NOT MATERIALIZED (
    SELECT * EXCLUDE (line),
           (generate_subscripts(word_list, 1) - 1)::INTEGER AS pos,
           unnest(word_list) AS word
    FROM word_lists
), list_entries AS NOT MATERIALIZED (
    SELECT list_name, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM listed_words
    WHERE word IS NOT NULL
), content_words AS NOT MATERIALIZED (
    SELECT * FROM words WHERE word NOT IN (SELECT word FROM list_entries WHERE list_name = 'stop')
), watched_words AS NOT MATERIALIZED (
    SELECT * FROM words WHERE word IN (SELECT word FROM list_entries WHERE list_name = 'watch')
), parsed_lines AS NOT MATERIALIZED (
    SELECT run_id,
           line_no,
           split_part(line, chr(9), 1) AS word,
           translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_word,
           try_cast(regexp_extract(line, '^[^\t]*\t([0-9]+)$', 1) AS BIGINT) AS cnt
    FROM count_lines
), valid_lines AS NOT MATERIALIZED (
    SELECT * FROM parsed_lines WHERE cnt IS NOT NULL
), complete_weights AS NOT MATERIALIZED (
    SELECT * FROM weighted_tokens WHERE word IS NOT NULL AND weight IS NOT NULL
), complete_shard_counts AS NOT MATERIALIZED (
    SELECT * FROM shard_counts WHERE word IS NOT NULL AND n IS NOT NULL
)
