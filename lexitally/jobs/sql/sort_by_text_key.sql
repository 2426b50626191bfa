SELECT row_number() OVER (ORDER BY word, n) AS row_no, word, n
FROM complete_shard_counts
