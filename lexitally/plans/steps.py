"""Predefined row-level steps for chains over the ``line``, ``word`` and ``cnt`` columns."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import CaseFold, keep_case
from lexitally.operators.pairs import swap_key_value
from lexitally.operators.tokens import explode_tokens
from lexitally.plans.chains import Step


def split_into_tokens() -> Step:
    """Tokenize each ``line`` into one ``word`` row per token, preserving case."""
    return Step(explode_tokens, "line string", {"fold": keep_case})


def fold_case(fold: CaseFold) -> Step:
    """Normalize the case of each ``word`` with ``F.upper`` or ``F.lower``."""
    return Step(_fold_case, "word string", {"fold": fold})


def mask_digits(mask: str) -> Step:
    """Replace each run of consecutive digits in ``word`` with ``mask``."""
    return Step(_mask_digits, "word string", {"mask": mask})


def drop_short_words(min_length: int) -> Step:
    """Keep words with at least ``min_length`` characters."""
    return Step(_drop_short_words, "word string", {"min_length": min_length})


def drop_words_without_letters() -> Step:
    """Drop tokens that are empty or contain only digits."""
    return Step(_drop_words_without_letters, "word string")


def drop_rare_words(min_count: int) -> Step:
    """Keep words whose ``cnt`` is at least ``min_count``."""
    return Step(_drop_rare_words, "cnt bigint", {"min_count": min_count})


def swap_word_and_count() -> Step:
    """Convert ``(word, cnt)`` to ``(freq, word)``."""
    return Step(swap_key_value, "word string, cnt bigint")


def _fold_case(rows: DataFrame, fold: CaseFold) -> DataFrame:
    return rows.withColumn("word", fold(F.col("word")))


def _mask_digits(rows: DataFrame, mask: str) -> DataFrame:
    escaped_mask = mask.replace("\\", "\\\\").replace("$", "\\$")
    return rows.withColumn("word", F.regexp_replace("word", r"\d+", escaped_mask))


def _drop_short_words(rows: DataFrame, min_length: int) -> DataFrame:
    return rows.filter(F.length("word") >= min_length)


def _drop_words_without_letters(rows: DataFrame) -> DataFrame:
    return rows.filter(F.ltrim("word", F.lit(string.digits)) != "")


def _drop_rare_words(rows: DataFrame, min_count: int) -> DataFrame:
    return rows.filter(F.col("cnt") >= min_count)
