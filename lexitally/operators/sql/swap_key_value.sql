SELECT n AS freq, word
FROM shard_counts
