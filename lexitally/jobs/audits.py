"""Data quality checks for input files and stored output, to run before a long job depends on them."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.numbers import checked_bigint, widen_to_decimal
from lexitally.operators.user_code import flat_map
from lexitally.sources.file_content import inspect_content
from lexitally.sources.filesystem import resolve_arrow_filesystem
from lexitally.sources.listing import list_files, repartition_by_size
from lexitally.sources.stored_counts import parse_counts, valid_counts
from lexitally.sources.text_files import is_hidden

_AUDIT_SCHEMA = "file_path string, n_bytes bigint, status string, n_lines bigint"
_LINES_PER_BLOCK_BITS = 16


def audit_file_table(files: DataFrame) -> DataFrame:
    """Return ``(file_path, hidden, n_bytes, status, n_lines)`` for each ``(file_path, file_bytes)`` row.

    The status is the first match among ``damaged``, ``empty``, ``bad_encoding`` and
    ``ok``. A corrupt file has a null line count and does not abort the audit.
    """

    def inspect_file(file) -> Iterator[tuple]:
        n_bytes = len(file.file_bytes)
        yield file.file_path, n_bytes, *inspect_content(
            file.file_path, n_bytes, pa.BufferReader(file.file_bytes)
        )

    return _with_hidden_flag(
        flat_map(files.select("file_path", "file_bytes"), inspect_file, _AUDIT_SCHEMA)
    )


def audit_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``audit_file_table`` report for every file under a folder.

    Files are read in chunks, so they can be of any size.
    """

    def inspect_file(file) -> Iterator[tuple]:
        file_system, path = resolve_arrow_filesystem(file.file_uri)
        with file_system.open_input_stream(path, compression=None) as stream:
            yield file.file_path, file.n_bytes, *inspect_content(
                file.file_path, file.n_bytes, stream
            )

    files = repartition_by_size(list_files(spark, folder))
    return _with_hidden_flag(flat_map(files, inspect_file, _AUDIT_SCHEMA))


def audit_stored_runs(stored: DataFrame) -> DataFrame:
    """Return line, error and token counts and an ``is_clean`` flag per run in ``(run_id, line_no, line)``.

    ``n_invalid`` counts malformed lines, ``n_repeated`` counts valid lines that duplicate
    an earlier word, and ``n_unsorted`` counts valid lines whose word sorts before that of
    the previous valid line.
    """
    word_stats = (
        parse_counts(stored)
        .groupBy("run_id", "word")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("cnt").alias("n_valid"),
            F.sum(widen_to_decimal("cnt")).alias("n_tokens"),
        )
    )
    totals = word_stats.groupBy("run_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.col("n_lines") - F.col("n_valid")).alias("n_invalid"),
        F.sum(F.greatest(F.col("n_valid") - 1, F.lit(0))).alias("n_repeated"),
        F.zeroifnull(checked_bigint(F.sum("n_tokens"))).alias("n_tokens"),
    )
    report = totals.join(
        _count_unsorted_lines(valid_counts(stored)), "run_id", "left"
    ).fillna({"n_unsorted": 0})
    is_clean = F.col("n_invalid") + F.col("n_repeated") + F.col("n_unsorted") == 0
    return report.select(
        "run_id",
        "n_lines",
        "n_invalid",
        "n_repeated",
        "n_unsorted",
        "n_tokens",
        is_clean.alias("is_clean"),
    )


def _count_unsorted_lines(counts: DataFrame) -> DataFrame:
    """Count out-of-order lines within blocks, then at block boundaries, so large runs are checked in parallel."""
    lines = counts.withColumn("block", F.shiftright("line_no", _LINES_PER_BLOCK_BITS))
    block_window = Window.partitionBy("run_id", "block").orderBy("line_no")
    blocks = (
        lines.withColumn("descends", F.col("word") < F.lag("word").over(block_window))
        .groupBy("run_id", "block")
        .agg(
            F.count_if("descends").alias("n_within"),
            F.min_by("word", "line_no").alias("first_word"),
            F.max_by("word", "line_no").alias("last_word"),
        )
    )
    run_window = Window.partitionBy("run_id").orderBy("block")
    return (
        blocks.withColumn(
            "descends", F.col("first_word") < F.lag("last_word").over(run_window)
        )
        .groupBy("run_id")
        .agg((F.sum("n_within") + F.count_if("descends")).alias("n_unsorted"))
    )


def _with_hidden_flag(report: DataFrame) -> DataFrame:
    return report.select(
        "file_path",
        is_hidden("file_path").alias("hidden"),
        "n_bytes",
        "status",
        "n_lines",
    )
