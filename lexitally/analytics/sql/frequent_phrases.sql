WITH held AS (
    SELECT n_words,
           unnest(list_distinct([array_to_string(word_list[start : start + n_words - 1], ' ')
                                 FOR start IN range(1, len(word_list) - n_words + 2)])) AS phrase
    FROM (SELECT word_list, unnest(range(2, 13))::INTEGER AS n_words FROM word_lists)
), frequent AS (
    SELECT phrase, n_words, count(*) AS support FROM held GROUP BY phrase, n_words HAVING support >= 5
), extended AS (
    SELECT unnest([regexp_replace(phrase, '^[^ ]+ ', ''), regexp_replace(phrase, ' [^ ]+$', '')]) AS phrase
    FROM frequent
)
SELECT * FROM frequent ANTI JOIN extended USING (phrase)
