"""Counts, sums and histograms by key.

Each is a hash aggregate with partial aggregation before the shuffle, so a task emits one
row per key however frequent the key is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import DEFAULT_SEED, exact_sum, random_weight
from lexitally.functions.text import CaseFold
from lexitally.operators.pairs import drop_null_pairs
from lexitally.operators.skew import explode_range, join_lookup
from lexitally.operators.tokens import explode_tokens, explode_words


def count_by_key(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Count the rows for each key, regardless of their values."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_tokens(lines: DataFrame, *by: str, fold: CaseFold = F.lower) -> DataFrame:
    """Return ``(*by, word, cnt)`` for each case-folded token of ``line``, including the empty token."""
    return count_by_key(explode_tokens(lines, *by, fold=fold), *by, "word")


def count_words(lines: DataFrame, *by: str, fold: CaseFold = F.lower) -> DataFrame:
    """Return ``(*by, word, cnt)`` for each case-folded word of ``line``."""
    return count_by_key(explode_words(lines, *by, fold=fold), *by, "word")


def count_term_and_doc_frequency(
    df: DataFrame, words: Column, doc_freq_col: str, weight: Column | None = None
) -> DataFrame:
    """Return ``(word, cnt, doc_freq_col)``: each word's total count and the number of rows that contain it.

    Words are deduplicated within each row, which avoids the shuffle of all (row, word)
    pairs that a distinct count needs. A row counts ``weight`` times, once by default.
    """
    tokenized = df.select(
        (F.lit(1) if weight is None else weight).alias("weight"), words.alias("words")
    )
    arrays = tokenized.select(
        "weight",
        F.posexplode(F.array("words", F.array_distinct("words"))).alias(
            "once", "words"
        ),
    )
    occurrences = arrays.select(
        "weight", "once", F.explode_outer("words").alias("word")
    )
    return (
        occurrences.filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.sum(F.col("weight") * (1 - F.col("once"))).alias("cnt"),
            F.sum(F.col("weight") * F.col("once")).alias(doc_freq_col),
        )
    )


def sum_by_key(pairs: DataFrame, key: str = "word", value: str = "weight") -> DataFrame:
    """``(key, total, n_rows)`` over the complete pairs. A total beyond 64 bits is an error."""
    agg_exprs = exact_sum(value).alias("total"), F.count("*").alias("n_rows")
    return drop_null_pairs(pairs, key, value).groupBy(key).agg(*agg_exprs)


def sum_counts_by_key(counts: DataFrame, *keys: str, count: str = "n") -> DataFrame:
    """Return ``(*keys, cnt)``, summing counts of up to 32 bits into 64-bit totals."""
    return counts.groupBy(*keys).agg(F.sum(count).alias("cnt"))


def merge_partial_counts(
    partials: DataFrame, shard: str = "shard", key: str = "word", count: str = "n"
) -> DataFrame:
    """Merge per-shard counts into ``(key, cnt, n_shards)``. A shard may have several rows for the same key."""
    agg_exprs = F.sum(count).alias("cnt"), F.count_distinct(shard).alias("n_shards")
    return drop_null_pairs(partials, key, count).groupBy(key).agg(*agg_exprs)


def total_shard_sets(
    partials: DataFrame, shard_labels: DataFrame, shard: str, label: str
) -> DataFrame:
    """Aggregate stored ``(shard, word, cnt)`` into ``(label, word, cnt, n_shards)`` without rereading the text.

    ``shard_labels`` maps each shard of interest to one ``label``. Other shards are excluded.
    """
    shard_lookup = shard_labels.select(shard, label).join(
        count_by_key(partials, shard, name="n_words"), shard
    )
    labelled = join_lookup(partials, shard_lookup, shard, weight="n_words")
    return labelled.groupBy(label, "word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("n_shards")
    )


def frequency_histogram(counts: DataFrame, *by: str, count: str = "cnt") -> DataFrame:
    """Return ``(*by, freq, n_words)``: the number of rows in a count table with each count."""
    return count_by_key(
        counts.select(*by, F.col(count).alias("freq")), *by, "freq", name="n_words"
    )


def sum_random_weights(counts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``weight_sum`` to ``(word, cnt)``: the sum of one independent random weight per occurrence.

    The weight of a word's k-th occurrence is derived from the seed, the word and k. Lines
    therefore need no id: duplicate lines get independent weights, and the sums depend on
    neither the order of the text nor how it is split into files.
    """
    occurrences = explode_range(counts, F.lit(1), F.col("cnt"), "occurrence")
    return occurrences.groupBy("word", "cnt").agg(
        F.sum(random_weight(seed, "word", "occurrence")).alias("weight_sum")
    )
