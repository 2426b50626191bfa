SELECT shard, word, sum(n)::BIGINT AS cnt
FROM complete_shard_counts
GROUP BY shard, word
