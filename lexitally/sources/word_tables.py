"""Parquet tables laid out for lookups by word without a full scan.

Tables are partitioned by first character, and each file covers a narrow range of words. A
lookup prunes to one partition and uses Parquet statistics to skip the files and pages that
cannot contain the word. A very common word simply spans several files.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.outputs import write_table


def write_word_table(df: DataFrame, output: str, then_by: Sequence[str] = ()) -> None:
    """Write a word table to a new folder. ``df`` should be range-partitioned by ``word``."""
    sorted_df = df.withColumn(
        "initial", F.substring("word", 1, 1)
    ).sortWithinPartitions("initial", "word", *then_by)
    write_table(sorted_df, output, partition_by=["initial"])


def read_word_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    words: str | Collection[str] | None = None,
) -> DataFrame:
    """Read a word table, optionally filtered to one or more ``words``."""
    df = spark.read.schema(f"{schema}, initial string").parquet(folder)
    if words is not None:
        words = [words] if isinstance(words, str) else list(words)
        df = df.filter(
            F.col("initial").isin([word[:1] for word in words])
            & F.col("word").isin(words)
        )
    return df.drop("initial")
