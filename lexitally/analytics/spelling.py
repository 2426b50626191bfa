"""Spelling suggestions that match rare words to known words by edit distance."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.aggregates import count_words
from lexitally.operators.ordering import with_row_number
from lexitally.sources.scratch import materialize

_WILDCARD = "?"
_MAX_UNHASHED_KEY_LENGTH = 64


def spelling_suggestions(lines: DataFrame, min_known: int = 5) -> DataFrame:
    """Return ``(word, cnt, n_candidates, suggestion, suggestion_cnt)`` for each rare word.

    A word is known if it occurs at least ``min_known`` times, and rare otherwise. Candidates are
    known words at edit distance 1: one insertion, deletion, substitution or adjacent transposition.
    The most frequent candidate is suggested, with ties broken by byte order. Words containing a
    digit are ignored.

    The join uses keys such as ``c?t``, each shared by at most 26 known words, so it has no hot
    keys and needs no pairwise edit distance check.
    """
    counts = count_words(lines).filter(~F.col("word").rlike(r"\d"))
    counts = materialize(counts.withColumn("word_id", F.monotonically_increasing_id()))
    rare = counts.filter(F.col("cnt") < min_known)
    known = with_row_number(
        counts.filter(F.col("cnt") >= min_known).drop("word_id"),
        [F.desc("cnt"), "word"],
        "rank",
    )

    candidates = _generate_join_keys(rare, known, "word_id", _rare_word_keys).join(
        _generate_join_keys(known, rare, "rank", _known_word_keys).hint("merge"), "key"
    )
    best_matches = candidates.groupBy("word_id").agg(
        F.count_distinct("rank").alias("n_candidates"), F.min("rank").alias("rank")
    )
    suggestions = best_matches.join(
        known.toDF("rank", "suggestion", "suggestion_cnt"), "rank"
    )
    n_candidates = F.zeroifnull("n_candidates").alias("n_candidates")
    return rare.join(suggestions, "word_id", "left").select(
        "word", "cnt", n_candidates, "suggestion", "suggestion_cnt"
    )


def _generate_join_keys(
    words: DataFrame,
    other_words: DataFrame,
    id_col: str,
    key_fn: Callable[..., list[Column]],
) -> DataFrame:
    """Generate join keys by splitting each word at every position.

    Words are skipped unless their length is within 1 of the length of a word in ``other_words``.
    """
    length = F.length("word")
    candidate_lengths = other_words.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    eligible_words = words.join(
        candidate_lengths, length == F.col("length"), "left_semi"
    )
    split_positions = eligible_words.withColumn(
        "at", F.explode(F.sequence(F.lit(0), length))
    )
    splits = split_positions.select(
        id_col,
        F.left("word", "at").alias("head"),
        F.substr("word", F.col("at") + 1).alias("tail"),
    )
    keys = splits.select(
        id_col, F.explode(F.array(*key_fn(F.col("head"), F.col("tail")))).alias("key")
    ).dropna()
    bounded_key = F.when(
        F.length("key") < _MAX_UNHASHED_KEY_LENGTH, F.col("key")
    ).otherwise(F.sha2("key", 256))
    return keys.withColumn("key", bounded_key)


def _rare_word_keys(head: Column, tail: Column) -> list[Column]:
    full_word = F.when(tail == "", head)
    return [
        F.coalesce(
            full_word, F.concat(head, F.lit(_WILDCARD), F.substr(tail, F.lit(2)))
        )
    ]


def _known_word_keys(head: Column, tail: Column) -> list[Column]:
    first = tail.substr(1, 1)
    second = tail.substr(2, 1)
    rest = F.substr(tail, F.lit(3))
    insertion = F.concat(head, F.lit(_WILDCARD), tail)
    substitution = F.when(first != "", F.concat(head, F.lit(_WILDCARD), second, rest))
    deletion = F.when(first != "", F.concat(head, second, rest))
    transposition = F.when(second != "", F.concat(head, second, first, rest))
    return [insertion, substitution, deletion, transposition]
