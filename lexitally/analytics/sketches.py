"""Approximate analytics using sketches whose size does not grow with the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import DEFAULT_SEED, is_sampled, seeded_hash
from lexitally.operators.aggregates import count_by_key, count_words
from lexitally.operators.pairs import lower_key
from lexitally.operators.similarity import replicate_to_tile_pairs
from lexitally.operators.tokens import explode_words
from lexitally.session import shuffle_partitions
from lexitally.sources.outputs import write_table

# 2^16 HyperLogLog registers: at most 64 KiB, with a standard error of 0.4%.
_HLL_REGISTER_BITS = 16
_FEEDS_PER_TILE = 16
# Count-min overestimates by more than N/10,000 with probability below (10,000/width)^depth, or 0.06%.
_COUNT_MIN_WIDTH = 1 << 16
_COUNT_MIN_DEPTH = 4
# A frequent-items sketch tracking m words has an error below 3 N/m, here a quarter of the threshold.
_COUNTERS_PER_HEAVY_HITTER = 12
_MERGE_GROUPS = 1024


def store_vocabulary_sketches(lines: DataFrame, output: str) -> None:
    """Write each feed's token count and a HyperLogLog sketch of its words to a new directory."""
    words = explode_words(_with_merge_group(lines), "feed", "merge_group")
    partial = words.groupBy("feed", "merge_group").agg(
        F.count("*").alias("n_tokens"),
        F.hll_sketch_agg("word", _HLL_REGISTER_BITS).alias("sketch"),
    )
    merged = partial.groupBy("feed").agg(
        F.sum("n_tokens").alias("n_tokens"), F.hll_union_agg("sketch").alias("sketch")
    )
    write_table(merged, output)


def read_vocabulary_sketches(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Read the stored ``(feed, n_tokens, sketch)`` rows."""
    return spark.read.schema("feed string, n_tokens bigint, sketch binary").parquet(
        sketch_dir
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Return ``(is_total, feed, n_tokens, est_words)`` per feed and overall, merging sketches of the same feed."""
    sizes = sketches.rollup("feed").agg(
        (F.grouping("feed") == 1).alias("is_total"),
        F.sum("n_tokens").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_words"),
    )
    return sizes.filter(F.col("n_tokens") > 0).select(
        "is_total", "feed", "n_tokens", "est_words"
    )


def estimate_vocabulary_overlap(sketches: DataFrame) -> DataFrame:
    """Return ``(feed_a, feed_b, est_shared, est_union)`` for each pair of non-null feeds, given one sketch per feed.

    The intersection is estimated by inclusion-exclusion, so its error is relative to the size of the union.
    """
    feed_sketches = sketches.filter(F.col("feed").isNotNull())
    n_tiles = max(1, math.ceil(feed_sketches.count() / _FEEDS_PER_TILE))

    def collect_tile_sketches(tile_col: str) -> Column:
        summary = F.struct(
            "feed", "sketch", F.hll_sketch_estimate("sketch").alias("size")
        )
        return F.collect_list(F.when(F.col("tile") == F.col(tile_col), summary))

    tiled = replicate_to_tile_pairs(feed_sketches, "feed", n_tiles).repartition(
        shuffle_partitions(sketches.sparkSession), "low", "high"
    )
    feed_pairs = (
        tiled.groupBy("low", "high")
        .agg(
            collect_tile_sketches("low").alias("one"),
            collect_tile_sketches("high").alias("other"),
        )
        .withColumn("one", F.explode("one"))
        .withColumn("other", F.explode("other"))
        .filter(
            (F.col("low") != F.col("high")) | (F.col("one.feed") < F.col("other.feed"))
        )
        .withColumn(
            "est_union",
            F.hll_sketch_estimate(F.hll_union("one.sketch", "other.sketch")),
        )
    )
    intersection_size = F.greatest(
        F.col("one.size") + F.col("other.size") - F.col("est_union"), F.lit(0)
    )
    return feed_pairs.select(
        F.least("one.feed", "other.feed").alias("feed_a"),
        F.greatest("one.feed", "other.feed").alias("feed_b"),
        F.least(intersection_size, "est_union").alias("est_shared"),
        "est_union",
    )


def find_heavy_hitters(lines: DataFrame, inverse_threshold: int = 1000) -> DataFrame:
    """Return ``(word, est_cnt, n_tokens)`` for words that make up about ``1 / inverse_threshold`` of tokens or more.

    Every word that meets the threshold is reported, and none below half of it. The estimation
    error is less than a quarter of the threshold, regardless of row order.
    """
    max_tracked = F.lit(_COUNTERS_PER_HEAVY_HITTER * inverse_threshold)
    words = explode_words(_with_merge_group(lines), "merge_group")
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), max_tracked
    ).alias("sketch")
    partial = words.groupBy("merge_group").agg(F.count("*").alias("n_tokens"), sketch)
    combined = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    ).alias("sketch")
    # Group by a constant key so that input without words yields no rows rather than an empty sketch.
    merged = partial.groupBy(F.lit(True)).agg(
        F.sum("n_tokens").alias("n_tokens"), combined
    )
    top_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_threshold)
    )
    estimates = merged.select(F.inline(top_words).alias("word", "est_cnt"), "n_tokens")
    return estimates.filter(
        F.col("est_cnt") * inverse_threshold >= 0.75 * F.col("n_tokens")
    )


def store_count_sketch(lines: DataFrame, output: str) -> None:
    """Write a count-min sketch of all words to a new directory as a ``(cell, cnt)`` table."""
    write_table(count_by_key(_count_min_cells(explode_words(lines)), "cell"), output)


def estimate_word_counts(words: DataFrame, sketch_dir: str) -> DataFrame:
    """Return ``(word, est_cnt)`` per distinct lowercased ``word`` from a stored sketch. Never underestimates."""
    sketch = words.sparkSession.read.schema("cell int, cnt bigint").parquet(sketch_dir)
    cells = _count_min_cells(lower_key(words.select("word").dropna()))
    # The sketch has at most width * depth rows, so it is safe to broadcast.
    cell_counts = cells.join(F.broadcast(sketch), "cell", "left")
    return cell_counts.groupBy("word").agg(F.min(F.zeroifnull("cnt")).alias("est_cnt"))


def frequency_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Return ``(feed, pct, est_freq)``: approximate word-count percentiles per feed, within 0.01% rank error."""
    estimates = F.percentile_approx(
        "cnt", [percentile / 100 for percentile in percentiles]
    )
    feed_quantiles = (
        count_words(lines, "feed").groupBy("feed").agg(estimates.alias("est_freq"))
    )
    return feed_quantiles.select(
        "feed",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "est_freq")),
    )


def sampled_word_count(
    lines: DataFrame, downsample_factor: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(word, sample_cnt, est_cnt)`` from a deterministic ``1 / downsample_factor`` sample of the lines.

    Sampling is keyed on ``file_id`` and ``byte_offset``, so duplicates of a line are sampled together.
    """
    counts = count_words(
        lines.filter(is_sampled(1 / downsample_factor, seed, "file_id", "byte_offset"))
    )
    return counts.select(
        "word",
        F.col("cnt").alias("sample_cnt"),
        (F.col("cnt") * downsample_factor).alias("est_cnt"),
    )


def _with_merge_group(lines: DataFrame) -> DataFrame:
    """Assign each input partition to a merge group, so that no single task has to merge every partition's sketch."""
    return lines.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)


def _count_min_cells(words: DataFrame) -> DataFrame:
    cells = [
        row * _COUNT_MIN_WIDTH
        + F.pmod(seeded_hash(row, "word_hash"), F.lit(_COUNT_MIN_WIDTH)).cast("int")
        for row in range(_COUNT_MIN_DEPTH)
    ]
    return words.withColumn("word_hash", F.xxhash64("word")).select(
        "word", F.explode(F.array(*cells)).alias("cell")
    )
