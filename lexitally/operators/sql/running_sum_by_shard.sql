SELECT shard, word, (sum(sum(n)) OVER (PARTITION BY shard ORDER BY word))::BIGINT AS running_sum
FROM complete_shard_counts
GROUP BY shard, word
