"""Filters based on manually maintained lists of ``(word, list_name)``.

Entries are matched against lower-cased words, ignoring ASCII case, and are not trimmed.
The joins have no broadcast hint because Spark automatically broadcasts small lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import ascii_lower


def remove_stop_words(df: DataFrame, word_lists_df: DataFrame) -> DataFrame:
    """Drop rows whose ``word`` is in the ``stop`` list."""
    return df.join(_get_word_list(word_lists_df, "stop"), "word", "left_anti").select(
        *df.columns
    )


def filter_watch_words(df: DataFrame, word_lists_df: DataFrame) -> DataFrame:
    """Keep rows whose ``word`` is in the ``watch`` list."""
    return df.join(_get_word_list(word_lists_df, "watch"), "word", "left_semi").select(
        *df.columns
    )


def _get_word_list(word_lists_df: DataFrame, list_name: str) -> DataFrame:
    return word_lists_df.filter(F.col("list_name") == list_name).select(
        ascii_lower("word").alias("word")
    )
