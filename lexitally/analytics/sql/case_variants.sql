SELECT lower(token) AS word,
       sum(uses)::BIGINT AS cnt,
       count(*) AS n_spellings,
       first(token ORDER BY uses DESC, token) AS top_spelling,
       max(uses) AS top_cnt
FROM (SELECT token, count(*) AS uses FROM tokens GROUP BY token)
GROUP BY word
HAVING n_spellings > 1
