WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM split
), phrases AS (
    SELECT id AS item_id, least(len(words), 10) AS n, words[place : place + 9] AS phrase
    FROM places
    WHERE is_item AND place <= greatest(len(words) - 9, 1)
), occurrences AS (
    SELECT id AS doc_id, item_id, unnest(range(place, place + n)) AS hit
    FROM (SELECT id, place, n, words[place : place + n - 1] AS phrase
          FROM places, (SELECT DISTINCT n FROM phrases)
          WHERE NOT is_item)
    JOIN phrases USING (n, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM occurrences
    GROUP BY doc_id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(found.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       found.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON found.doc_id = id
WHERE NOT is_item
