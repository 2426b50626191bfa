"""Operators that explode text into lines, tokens, words or numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName
from lexitally.functions.numbers import parse_integer
from lexitally.functions.text import (
    CaseFold,
    split_lines,
    split_numbers,
    split_tokens,
    split_words,
)


def explode_lines(
    documents: DataFrame, *keep: ColumnOrName, text: str = "text"
) -> DataFrame:
    """Return one row per document line, with the ``keep`` columns, 0-based ``line_no`` and ``line``."""
    return documents.select(
        *keep, F.posexplode(split_lines(text)).alias("line_no", "line")
    )


def tokenize(lines: DataFrame, *keep: ColumnOrName, line: str = "line") -> DataFrame:
    """Return one row per token (including empty ones), with the ``keep`` columns, 0-based ``pos`` and ``token``."""
    return lines.select(*keep, F.posexplode(split_tokens(line)).alias("pos", "token"))


def explode_tokens(
    lines: DataFrame, *keep: ColumnOrName, fold: CaseFold = F.lower, line: str = "line"
) -> DataFrame:
    """Return one row per case-folded token (including empty ones), with the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(split_tokens(line, fold)).alias("word"))


def explode_words(
    lines: DataFrame, *keep: ColumnOrName, fold: CaseFold = F.lower, line: str = "line"
) -> DataFrame:
    """Return one row per case-folded word, with the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(split_words(line, fold)).alias("word"))


def explode_word_positions(
    lines: DataFrame, *keep: str, line: str = "line"
) -> DataFrame:
    """Return one row per lower-cased ``word``, with its 0-based ``pos`` in the line's ``words`` array.

    Extract what you need from ``words`` and drop it before any shuffle, which would copy it for every word.
    """
    words_df = lines.select(*keep, split_words(line).alias("words"))
    # With a plain explode, the optimizer splits each line twice more to test for an empty array.
    positions_df = words_df.select(
        "*", F.posexplode_outer("words").alias("pos", "word")
    )
    return positions_df.filter(F.col("pos").isNotNull())


def explode_word_pairs(
    lines: DataFrame, offsets: Sequence[int] = (1,), line: str = "line"
) -> DataFrame:
    """Pair each ``word`` with the ``next_word`` at each offset, or null if the offset falls outside the line."""
    neighbors = [F.get("words", F.col("pos") + offset) for offset in offsets]
    next_word = neighbors[0] if len(neighbors) == 1 else F.explode(F.array(*neighbors))
    return explode_word_positions(lines, line=line).select(
        "word", next_word.alias("next_word")
    )


def extract_integers(
    lines: DataFrame, *keep: ColumnOrName, line: str = "line"
) -> DataFrame:
    """Return one row per word that parses as a 32-bit integer, with the ``keep`` columns and ``num``.

    Signs and decimal points are delimiters, so ``-3.14`` yields 3 and 14.
    """
    numbers_df = lines.select(*keep, F.explode(split_numbers(line)).alias("num"))
    return numbers_df.withColumn("num", parse_integer("num")).filter(
        F.col("num").isNotNull()
    )
