"""N-gram, co-occurrence and collocation analysis. Pairs and n-grams never cross line boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import DEFAULT_SEED
from lexitally.functions.text import phrase_at
from lexitally.operators.aggregates import count_by_key, count_words, sum_counts_by_key
from lexitally.operators.graphs import connected_components
from lexitally.operators.shares import deal_by_key, in_small_shares, worth_dealing
from lexitally.operators.skew import CommonKeys, join_lookup
from lexitally.operators.tokens import (
    explode_word_pairs,
    explode_word_positions,
    explode_words,
)
from lexitally.sources.scratch import materialize

# Fraction of lines sampled to detect hot keys. This affects partitioning only, never the counts.
_PLANNING_SAMPLE_FRACTION = 0.01


def ngram_counts(
    lines: DataFrame, sizes: Sequence[int] = (2, 3), min_count: int = 2
) -> DataFrame:
    """Return ``(ngram, n, cnt)`` for word n-grams that occur at least ``min_count`` times."""
    with in_small_shares(lines) as partitioned_lines:
        if worth_dealing(lines):
            counts = _count_ngrams_by_prefix(lines, sizes, min_count)
        else:
            counts = count_by_key(
                _explode_prefix_ngrams(_extract_longest_phrases(lines, sizes), sizes),
                "ngram",
                "n",
            )
        frequent_ngrams = counts.filter(F.col("cnt") >= min_count)
        return (
            frequent_ngrams
            if partitioned_lines is lines
            else materialize(frequent_ngrams)
        )


def _count_ngrams_by_prefix(
    lines: DataFrame, sizes: Sequence[int], min_count: int
) -> DataFrame:
    """Return ``(ngram, n, cnt)`` for all n-grams that occur at least ``min_count`` times, plus some rarer ones.

    N-grams rarely repeat within a task, so map-side aggregation would save little. Only the longest n-gram
    at each position is shuffled, partitioned by prefix, and the shorter ones are derived from it afterwards.
    """
    prefix = F.substring_index("phrase", " ", min(sizes))
    sampled_phrases = _extract_longest_phrases(
        lines.sample(_PLANNING_SAMPLE_FRACTION, DEFAULT_SEED), sizes
    )
    hot_keys = CommonKeys.find(sampled_phrases.withColumn("start", prefix), "start")
    # A hot prefix would overload one task, so salt it and sum the partial counts afterwards.
    salt = F.when(hot_keys.holds("start"), F.spark_partition_id()).alias("slice_no")
    phrases = (
        _extract_longest_phrases(lines, sizes)
        .withColumn("start", prefix)
        .select(salt, "phrase")
    )
    shuffled = deal_by_key(
        phrases,
        {"start": prefix, "slice_no": F.col("slice_no")},
        made_from=lines,
        n_tables=3,
    )
    counts = count_by_key(
        _explode_prefix_ngrams(shuffled, sizes), "start", "slice_no", "ngram", "n"
    )
    candidates = counts.filter(
        (F.col("cnt") >= min_count) | F.col("slice_no").isNotNull()
    )
    return sum_counts_by_key(candidates, "ngram", "n", count="cnt")


def _extract_longest_phrases(lines: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Extract a ``phrase`` of up to ``max(sizes)`` words at each position with at least ``min(sizes)`` words left."""
    positions = explode_word_positions(lines).filter(
        F.size("words") - F.col("pos") >= min(sizes)
    )
    return positions.select(phrase_at("words", "pos", max(sizes)).alias("phrase"))


def _explode_prefix_ngrams(phrases: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode each ``phrase`` into one row per prefix ``ngram`` whose length ``n`` is in ``sizes``."""
    candidates = [
        F.struct(
            F.substring_index("phrase", " ", n).alias("ngram"), F.lit(n).alias("n")
        )
        for n in sizes
    ]
    with_length = phrases.withColumn("room", F.size(F.split("phrase", " ")))
    return with_length.select("*", F.inline(F.array(*candidates))).filter(
        F.col("n") <= F.col("room")
    )


def count_nearby_pairs(lines: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(word_a, word_b, cnt)`` for unordered pairs of distinct words at most ``max_distance`` apart.

    Pairs of two hot words have low cardinality and repeat often, so they are aggregated map-side. That would
    save little for the other pairs in a large corpus, which are packed several per row and counted after the shuffle.
    """
    pair_cols = F.least("word", "next_word").alias("word_a"), F.greatest(
        "word", "next_word"
    ).alias("word_b")
    pairs = explode_word_pairs(lines, range(1, max_distance + 1)).filter(
        F.col("word") != F.col("next_word")
    )
    if not worth_dealing(lines):
        return count_by_key(pairs.select(*pair_cols), "word_a", "word_b")
    hot_keys = CommonKeys.find(
        explode_words(lines.sample(_PLANNING_SAMPLE_FRACTION, DEFAULT_SEED)), "word"
    )
    hot_pairs = pairs.filter(
        hot_keys.holds("word") & hot_keys.holds("next_word")
    ).select(*pair_cols)
    other_counts = count_by_key(
        _repartition_uncommon_pairs(lines, max_distance, hot_keys), "word", "next_word"
    )
    return count_by_key(hot_pairs, "word_a", "word_b").unionByName(
        other_counts.select(*pair_cols, "cnt")
    )


def _repartition_uncommon_pairs(
    lines: DataFrame, max_distance: int, hot_keys: CommonKeys
) -> DataFrame:
    """Return ``(word, next_word)``, partitioned by ``word``, for nearby distinct words that are not both hot keys.

    ``word`` is the one that is not a hot key or, if neither is, the first in byte order.
    """
    offsets = [offset for offset in range(-max_distance, max_distance + 1) if offset]
    neighbors = {
        f"near_{i}": F.get("words", F.col("pos") + offset)
        for i, offset in enumerate(offsets)
    }
    context_words = [
        F.when((F.col(name) > F.col("word")) | hot_keys.holds(name), F.col(name))
        for name in neighbors
    ]
    positions = (
        explode_word_positions(lines)
        .filter(~hot_keys.holds("word"))
        .withColumns(neighbors)
    )
    packed_pairs = positions.select(
        F.concat_ws(" ", "word", *context_words).alias("company")
    )
    shuffled = deal_by_key(
        packed_pairs, {"word": F.substring_index("company", " ", 1)}, made_from=lines
    )
    pairs = shuffled.select(
        "word", F.explode(F.split("company", " ")).alias("next_word")
    )
    return pairs.filter(F.col("word") != F.col("next_word"))


def join_word_attributes(
    pairs: DataFrame, word_attributes: DataFrame, weight: str
) -> DataFrame:
    """Join a materialized table keyed by ``word`` to both sides of each pair, with suffixes ``_a`` and ``_b``."""
    for side in "ab":
        suffixed = word_attributes.toDF(
            *(f"{name}_{side}" for name in word_attributes.columns)
        )
        pairs = join_lookup(pairs, suffixed, f"word_{side}", weight=f"{weight}_{side}")
    return pairs


def word_cooccurrence(
    lines: DataFrame, max_distance: int = 3, min_count: int = 5
) -> DataFrame:
    """Return frequently co-occurring word pairs with their ``lift``, the ratio of observed to expected count."""
    # Each pair contributes to the marginal totals of both words and is retained only if frequent,
    # so the many rare pairs are processed once and never materialized.
    null_word = F.lit(None)
    word_a_if_frequent = F.when(F.col("cnt") >= min_count, F.col("word_a"))
    entries = F.stack(
        F.lit(3), "word_a", null_word, "word_b", null_word, word_a_if_frequent, "word_b"
    ).alias("word_a", "word_b")
    with in_small_shares(lines):
        totals = materialize(
            count_nearby_pairs(lines, max_distance)
            .select(entries, "cnt")
            .filter(F.col("word_a").isNotNull())
            .groupBy("word_a", "word_b")
            .agg(F.sum("cnt").alias("cnt"))
        )
    marginals = totals.filter(F.col("word_b").isNull()).select(
        F.col("word_a").alias("word"), F.col("cnt").alias("total")
    )
    frequent_pairs = totals.filter(F.col("word_b").isNotNull())
    pairs = join_word_attributes(
        frequent_pairs, marginals.filter(F.col("total") >= min_count), weight="total"
    )
    marginal_sum = marginals.agg(F.sum("total").cast("double")).scalar()
    lift = (
        marginal_sum
        * F.col("cnt")
        / (F.col("total_a").cast("double") * F.col("total_b"))
    )
    return pairs.select("word_a", "word_b", "cnt", lift.alias("lift"))


def collocation_groups(
    lines: DataFrame, min_count: int = 3, max_word_to_pair_ratio: int = 20
) -> DataFrame:
    """Return ``(word, group_word, group_size)`` for the connected components of the collocation graph.

    Two words share an edge if they are adjacent at least ``min_count`` times and neither word's count exceeds
    ``max_word_to_pair_ratio`` times the pair's. Each component is identified by its first word in byte order.
    """
    # Each occurrence has at most two neighbors, so rarer words cannot have an edge.
    word_counts = materialize(count_words(lines).filter(2 * F.col("cnt") >= min_count))
    with in_small_shares(lines):
        frequent_pairs = materialize(
            count_nearby_pairs(lines, 1).filter(F.col("cnt") >= min_count)
        )
    pairs = join_word_attributes(frequent_pairs, word_counts, weight="cnt")
    edges = pairs.filter(
        max_word_to_pair_ratio * F.col("cnt") >= F.greatest("cnt_a", "cnt_b")
    ).select("word_a", "word_b")
    members = connected_components(edges).toDF("word", "group_word")
    return join_lookup(
        members,
        count_by_key(members, "group_word", name="group_size"),
        "group_word",
        "group_size",
    )
