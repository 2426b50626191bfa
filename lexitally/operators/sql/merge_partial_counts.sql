SELECT word, sum(n)::BIGINT AS cnt, count(DISTINCT shard) AS n_shards
FROM complete_shard_counts
GROUP BY word
