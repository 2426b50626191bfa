"""Queries that apply the operators to the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators import aggregates, ordering, pairs, rules, tokens, user_code
from lexitally.sources.tables import load_table, load_text_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into one row per token, with its position and original case."""
    return tokens.tokenize(load_text_table(spark, data_dir), "file_id", "byte_offset")


def extract_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every word that parses as a 32-bit integer."""
    return tokens.extract_integers(
        load_text_table(spark, data_dir), "file_id", "byte_offset"
    )


def unit_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a weight of 1 to every lower-cased token."""
    return pairs.with_unit_weight(
        tokens.explode_tokens(load_text_table(spark, data_dir))
    )


def random_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token a pseudorandom weight based on its position, so redelivered lines get the same weights."""
    return pairs.with_random_weight(
        tokenize(spark, data_dir), "file_id", "byte_offset", "pos"
    )


def lower_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case the words of the shard counts without re-aggregating them."""
    return pairs.lower_key(load_table(spark, data_dir, "shard_counts"))


def upper_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case the words of the weighted tokens and pass the weights through."""
    return pairs.upper_key(load_table(spark, data_dir, "weighted_tokens"))


def swap_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the word and count columns of the shard counts."""
    return pairs.swap_key_value(
        load_table(spark, data_dir, "shard_counts"), "word", "n"
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum of the signed 64-bit weights for each word."""
    return aggregates.sum_by_key(load_table(spark, data_dir, "weighted_tokens"))


def sum_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the 32-bit counts by shard and word."""
    counts_df = pairs.drop_null_pairs(
        load_table(spark, data_dir, "shard_counts"), "word", "n"
    )
    return aggregates.sum_counts_by_key(counts_df, "shard", "word")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each number, regardless of their values. Null keys form their own group."""
    return aggregates.count_by_key(
        load_table(spark, data_dir, "number_tokens"), "num", name="n_rows"
    )


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the counts of all shards into a 64-bit total and a number of shards per word."""
    return aggregates.merge_partial_counts(load_table(spark, data_dir, "shard_counts"))


def running_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum of weights by word, in byte order."""
    return ordering.running_sum_by_key(
        load_table(spark, data_dir, "weighted_tokens"), "word", "weight"
    )


def running_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and cumulative row count for each number, in ascending order."""
    return ordering.running_count_by_key(
        load_table(spark, data_dir, "number_tokens"), "num"
    )


def running_sum_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running sum of counts by word within each shard."""
    return ordering.running_sum_by_key(
        load_table(spark, data_dir, "shard_counts"), "word", "n", group_by=["shard"]
    )


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the capitalized words of each line with a Python row function."""
    lines_df = load_text_table(spark, data_dir).select("file_id", "byte_offset", "line")
    schema = "file_id bigint, byte_offset bigint, char_pos int, token string"
    return user_code.flat_map(lines_df, rules.capitalized_tokens, schema)


def reduce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's median weight with a Python group function."""
    schema = "word string, n_values bigint, n_distinct bigint, median_weight bigint"
    return user_code.reduce_groups(
        _load_weights(spark, data_dir), ["word"], "weight", rules.lower_median, schema
    )


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's weight of greatest magnitude with a Python merge function."""
    partials_df = _load_weights(spark, data_dir).select(
        "word",
        F.col("weight").alias("strongest_weight"),
        F.lit(1).cast("bigint").alias("n_values"),
    )
    return user_code.combine_by_key(partials_df, ["word"], rules.strongest_weight)


def _load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.drop_null_pairs(
        load_table(spark, data_dir, "weighted_tokens"), "word", "weight"
    )
