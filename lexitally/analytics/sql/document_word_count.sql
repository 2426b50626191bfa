WITH document_lines AS (
    SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')) AS line
    FROM documents
    WHERE text <> ''
), document_tokens AS (
    SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(line, '[^a-zA-Z0-9]+$', ''), '[^a-zA-Z0-9]')) AS token
    FROM document_lines
    WHERE line = '' OR regexp_matches(line, '[a-zA-Z0-9]')
)
SELECT lower(token) AS word, count(*) AS cnt, count(DISTINCT doc_id) AS n_docs
FROM document_tokens
GROUP BY word
