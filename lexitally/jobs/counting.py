"""Word count and histogram jobs that read text and write sorted key/value text.

``source`` is a text file, folder or glob, or a Parquet table with a ``line`` column. Tables are
identified by a ``.parquet`` suffix or by ``source_format``. The empty token is counted as a
word. Output is globally sorted across files, ``_SUCCESS`` is written only on completion, and
any failure raises an exception. Each job returns its result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import DEFAULT_SEED
from lexitally.operators.aggregates import (
    count_tokens,
    count_words,
    frequency_histogram,
    sum_random_weights,
)
from lexitally.operators.ordering import cumulative_counts, running_count_by_key
from lexitally.operators.tokens import extract_integers
from lexitally.plans.stages import materialize_stage
from lexitally.sources.kv_text import write_kv_text, write_sorted_pairs
from lexitally.sources.outputs import validate_output_path, write_table
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope
from lexitally.sources.text_files import read_lines, read_text


def word_count(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    keep_empty: bool = True,
    source_format: str | None = None,
) -> DataFrame:
    """Write ``word<TAB>cnt`` for every lowercased word to a new folder."""
    return _run_job(
        spark,
        source,
        source_format,
        output,
        count_tokens if keep_empty else count_words,
        replace=False,
    )


def upper_word_count(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Write ``word<TAB>cnt`` for every uppercased word, overwriting existing output."""
    return _run_job(
        spark, source, source_format, output, _count_upper_tokens, replace=True
    )


def weighted_word_sum(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    seed: int = DEFAULT_SEED,
    source_format: str | None = None,
) -> DataFrame:
    """Write each lowercased word's sum of seeded random weights to a new folder.

    Returns ``(word, cnt, weight_sum)``; the text output omits ``cnt``.
    """
    lines = read_lines(spark, source, source_format)
    validate_output_path(lines, output, replace=False)
    sums = materialize(sum_random_weights(count_tokens(lines), seed))
    write_kv_text(sums, output, "word", "weight_sum", order_by=["word"])
    return sums


def word_frequency_histogram(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Write the number of words at each frequency as ``freq<TAB>n_words``, overwriting existing output."""

    def compute_histogram(lines: DataFrame) -> DataFrame:
        return frequency_histogram(count_tokens(lines))

    return _run_job(
        spark, source, source_format, output, compute_histogram, replace=True
    )


def staged_word_histogram(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Write the frequency histogram in two stages, materializing the intermediate counts as text."""

    def compute_histogram(lines: DataFrame) -> DataFrame:
        return frequency_histogram(
            materialize_stage(_count_upper_tokens(lines), "text")
        )

    return _run_job(
        spark, source, source_format, output, compute_histogram, replace=True
    )


def cumulative_word_count(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Write cumulative token counts ordered by uppercased word, overwriting existing output."""
    return _run_job(
        spark,
        source,
        source_format,
        output,
        _cumulative_upper_counts,
        replace=True,
        in_ranges=True,
    )


def cumulative_number_histogram(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Stage the running word totals as text and write the cumulative distribution of all integers in it.

    The second stage reads that text as plain lines, so digit-only words are counted as
    integers along with the totals.
    """

    def compute_histogram(lines: DataFrame) -> DataFrame:
        staged_path = scratch_folder(spark, "running-totals")
        write_kv_text(
            _cumulative_upper_counts(lines), staged_path, "word", "running_cnt"
        )
        numbers = extract_integers(spark.read.text(staged_path), line="value")
        return running_count_by_key(numbers, "num").select("num", "running_n")

    return _run_job(
        spark,
        source,
        source_format,
        output,
        compute_histogram,
        replace=True,
        in_ranges=True,
    )


def folder_cumulative_counts(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Write per-file running totals of uppercased words, without merging across files.

    Returns ``(file_uri, word, running_cnt)``; the text output omits ``file_uri``.
    """
    lines = read_text(spark, source)
    validate_output_path(lines, output, replace=True, source=source)
    result_path = scratch_folder(spark, "result")
    with scratch_scope(spark):
        # URIs share a common prefix and are slow to compare, so sort by a numeric hash first.
        counts = _count_upper_tokens(lines, "file_uri").withColumn(
            "file_hash", F.xxhash64("file_uri")
        )
        totals = materialize(
            cumulative_counts(counts, "file_hash", "file_uri").drop("file_hash"),
            result_path,
        )
    write_kv_text(
        totals,
        output,
        "word",
        "running_cnt",
        replace=True,
        order_by=["word", "running_cnt"],
    )
    return totals


def shard_partial_counts(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Write per-file partial counts of uppercased words to a new Parquet folder.

    The shard key is ``file_id`` for tables and ``file_uri`` for raw text. Any set of files can
    be aggregated later with ``total_shard_sets``.
    """
    lines = read_lines(spark, source, source_format)
    partial_counts = _count_upper_tokens(
        lines, "file_id" if "file_id" in lines.columns else "file_uri"
    )
    write_table(partial_counts, output)
    return spark.read.schema(partial_counts.schema).parquet(output)


def _count_upper_tokens(lines: DataFrame, *by: str) -> DataFrame:
    return count_tokens(lines, *by, fold=F.upper)


def _cumulative_upper_counts(lines: DataFrame) -> DataFrame:
    return cumulative_counts(_count_upper_tokens(lines))


def _run_job(
    spark: SparkSession,
    source: str,
    source_format: str | None,
    output: str,
    compute: Callable[[DataFrame], DataFrame],
    *,
    replace: bool,
    in_ranges: bool = False,
) -> DataFrame:
    with scratch_scope(spark):
        lines = read_lines(spark, source, source_format)
        validate_output_path(lines, output, replace=replace, source=source)
        return write_sorted_pairs(
            compute(lines), output, replace=replace, in_ranges=in_ranges
        )
