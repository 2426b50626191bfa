"""Maximal frequent phrase mining with Apriori-style pruning.

A phrase can be frequent only if all its subphrases are. Phrases are therefore counted
in a few passes, each at most doubling the phrase length, and only at positions where
the previous pass found frequent phrases with consecutive start positions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import phrase_at, split_words
from lexitally.operators.aggregates import count_by_key
from lexitally.operators.shares import in_small_shares
from lexitally.operators.sieve import Sieve
from lexitally.operators.skew import join_lookup
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope


def frequent_phrases(
    lines: DataFrame, min_support: int = 5, max_words: int = 12
) -> DataFrame:
    """Return ``(phrase, n_words, support)`` for frequent phrases not contained in a longer frequent phrase.

    A phrase is 2 to ``max_words`` consecutive words of a line, and is frequent if at least
    ``min_support`` rows contain it.
    """
    output_dir = scratch_folder(lines.sparkSession, "phrases")
    with scratch_scope(lines.sparkSession), in_small_shares(lines):
        candidates = _deduplicate_lines(lines)
        base_len = min(2, max_words)
        results = [
            _filter_by_support(_extend_phrases(candidates, 1, base_len), min_support)
        ]
        if base_len < max_words:
            # Most lines contain a frequent bigram, so pruning start positions would shuffle more than it saves.
            bigram_filter, trigrams = Sieve.of(results[0], "phrase"), _extend_phrases(
                candidates, 1, 3, shortest=3
            )
            for substring_count in (2, -2):
                trigrams = bigram_filter.sift(
                    trigrams, F.substring_index("phrase", " ", substring_count)
                )
            base_len, results = 3, [*results, _filter_by_support(trigrams, min_support)]
        while base_len < max_words:
            longest = min(2 * base_len, max_words)
            candidates = materialize(
                _prune_start_positions(candidates, results[-1], base_len)
            )
            base_len, results = longest, [
                *results,
                _filter_by_support(
                    _extend_phrases(candidates, base_len, longest), min_support
                ),
            ]
        return materialize(
            _filter_maximal_phrases(reduce(DataFrame.unionByName, results)), output_dir
        )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines into ``(line_id, copies, words, starts)`` so that boilerplate is processed once.

    Initially, ``starts`` contains every word position.
    """
    distinct_lines = count_by_key(lines, "line", name="copies").withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    tokenized = materialize(
        distinct_lines.select("line_id", "copies", split_words("line").alias("words"))
    )
    return tokenized.filter(F.size("words") > 1).withColumn(
        "starts", F.sequence(F.lit(0), F.size("words") - 1)
    )


def _extend_phrases(
    candidates: DataFrame, base_len: int, longest: int, shortest: int | None = None
) -> DataFrame:
    """Return ``(phrase, n_words, copies)`` for each line's candidate phrases of ``shortest`` to ``longest`` words.

    ``shortest`` defaults to ``base_len + 1``. ``starts`` lists the sorted positions of a line's frequent phrases
    of ``base_len`` words. Extending a phrase by n words requires the next n positions to be in ``starts`` too.
    """

    def build_phrases(n_words: int) -> Column:
        n_extra = n_words - base_len
        starts = F.filter(
            "starts",
            lambda start, index: F.get("starts", index + n_extra) == start + n_extra,
        )
        phrases = F.array_distinct(
            F.transform(starts, lambda start: phrase_at("words", start, n_words))
        )
        return F.struct(phrases.alias("phrases"), F.lit(n_words).alias("n_words"))

    lengths = range(shortest or base_len + 1, longest + 1)
    by_length = candidates.select(
        "copies", F.inline(F.array(*map(build_phrases, lengths)))
    )
    return by_length.select(F.explode("phrases").alias("phrase"), "n_words", "copies")


def _filter_by_support(phrases: DataFrame, min_support: int) -> DataFrame:
    support_counts = phrases.groupBy("phrase", "n_words").agg(
        F.sum("copies").alias("support")
    )
    return materialize(support_counts.filter(F.col("support") >= min_support))


def _prune_start_positions(
    candidates: DataFrame, frequent: DataFrame, length: int
) -> DataFrame:
    """Keep the start positions of frequent ``length``-word phrases, dropping lines with fewer than two.

    Phrases are matched by hash. A collision only retains an extra position, which the next support count rejects.
    """
    hashes = materialize(
        frequent.filter(F.col("n_words") == length)
        .groupBy(F.xxhash64("phrase").alias("phrase_hash"))
        .agg(F.sum("support").alias("support"))
    )
    positions = candidates.select(
        "line_id", "words", F.explode("starts").alias("start")
    )
    positions = positions.select(
        "line_id",
        "start",
        F.xxhash64(phrase_at("words", "start", length)).alias("phrase_hash"),
    )
    matched_starts = materialize(
        join_lookup(
            Sieve.of(hashes, "phrase_hash").sift(positions, "phrase_hash"),
            hashes,
            "phrase_hash",
            "support",
        )
        .groupBy("line_id")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
        .filter(F.size("starts") > 1)
    )
    return (
        Sieve.of(matched_starts, "line_id")
        .sift(candidates.drop("starts"), "line_id")
        .join(matched_starts, "line_id")
    )


def _filter_maximal_phrases(frequent: DataFrame) -> DataFrame:
    """Drop phrases that another frequent phrase extends by one word at either end."""
    # Each phrase emits its prefix and suffix with a sentinel support of 0. Unlike an anti join,
    # this is aggregated map-side, however many extensions a subphrase has.
    prefix, suffix = (
        F.expr(f"substring_index(phrase, ' ', {count})")
        for count in ("n_words - 1", "1 - n_words")
    )
    sentinel = (F.col("n_words") - 1, F.lit(0).cast("bigint"))
    entries = F.stack(
        F.lit(3), *frequent.columns, prefix, *sentinel, suffix, *sentinel
    ).alias(*frequent.columns)
    flagged = (
        frequent.select(entries)
        .groupBy("phrase", "n_words")
        .agg(F.min("support").alias("support"))
    )
    return flagged.filter(F.col("support") > 0)
