"""Jobs that process the stored output of earlier word count runs.

``source`` is a counting job's output folder, a parent folder or glob of several, or a Parquet table
of ``(run_id, line_no, line)``. Rejected lines are saved alongside the job's output with their run,
position and rejection reason, and can be loaded with ``read_rejects``.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import exact_sum
from lexitally.functions.text import has_line_break
from lexitally.jobs.counting import word_count
from lexitally.operators.aggregates import count_by_key, frequency_histogram
from lexitally.operators.ordering import with_next_key
from lexitally.operators.pairs import lower_key, swap_key_value
from lexitally.operators.skew import join_lookup
from lexitally.session import shuffle_partitions
from lexitally.sources import filesystem
from lexitally.sources.kv_text import read_kv_text, write_kv_text, write_sorted_pairs
from lexitally.sources.outputs import (
    validate_output_path,
    sort_globally,
    read_with_row_numbers,
)
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope
from lexitally.sources.stored_counts import (
    read_stored_runs,
    get_rejected_lines,
    valid_counts,
)


def histogram_from_stored_counts(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Write ``freq<TAB>n_words`` histograms partitioned by run, overwriting any existing output.

    Each valid line counts as one word; duplicate words are not merged.
    """
    stored = _load_stored_runs(spark, source, source_format, output)
    histograms = materialize(frequency_histogram(valid_counts(stored), "run_id"))
    write_kv_text(
        histograms,
        output,
        "freq",
        "n_words",
        replace=True,
        rejects=get_rejected_lines(stored, words_are_written=False),
        order_by=["freq"],
        partition_by=["run_id"],
        # The histograms are small but span many partition folders, so spread the write across all tasks.
        files=shuffle_partitions(spark),
    )
    return histograms


def merge_stored_runs(
    spark: SparkSession, source: str, output: str, *, source_format: str | None = None
) -> DataFrame:
    """Merge all runs case-insensitively into sorted ``word<TAB>cnt`` text, overwriting any existing output.

    Returns ``(word, cnt, n_runs)``. Fails if a total overflows 64 bits.
    """
    return _merge_runs(_load_stored_runs(spark, source, source_format, output), output)


def count_merge_histogram(
    spark: SparkSession,
    source: str,
    earlier_runs: str,
    merged: str,
    histogram: str,
    *,
    source_format: str | None = None,
) -> DataFrame:
    """Count words in new text, merge with the text output of earlier runs, and write a histogram of the totals.

    The three stages run in sequence, each reading the text output of the previous one after it succeeds.
    Existing output at ``merged`` and ``histogram`` is overwritten. Returns ``(freq, n_words)``.
    """
    output_uris = [filesystem.to_uri(spark, output) for output in (merged, histogram)]
    if filesystem.is_within_folder(*output_uris) or filesystem.is_within_folder(
        *reversed(output_uris)
    ):
        raise ValueError("the merged counts and the histogram need separate folders")
    with scratch_scope(spark):
        stored = read_stored_runs(spark, earlier_runs, "text")
        new_counts_dir = scratch_folder(spark, "new-counts")
        for output in (merged, histogram):
            for input_path in (source, earlier_runs):
                validate_output_path(stored, output, replace=True, source=input_path)
        word_count(spark, source, new_counts_dir, source_format=source_format)
        _merge_runs(stored.union(read_stored_runs(spark, new_counts_dir)), merged)
    totals = read_kv_text(spark, merged, "word string, cnt bigint")
    return write_sorted_pairs(frequency_histogram(totals), histogram, replace=True)


def sort_by_count(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    files: int | None = None,
    source_format: str | None = None,
) -> DataFrame:
    """Write all valid lines as ``freq<TAB>word``, globally sorted across files, overwriting any existing output.

    Returns ``(row_no, freq, word)``. Counts sort numerically, with ties broken by word.
    """
    stored = _load_stored_runs(spark, source, source_format, output)
    sorted_dir = scratch_folder(spark, "sorted")
    pairs = swap_key_value(valid_counts(stored))
    rejects = get_rejected_lines(stored, words_are_written=True)
    # Sort once and persist the result for both the text output and the row-numbered table.
    sorted_df = sort_globally(
        pairs, ["freq", "word"], files or max(2, shuffle_partitions(spark))
    )
    sorted_df.persist(StorageLevel.DISK_ONLY)
    try:
        sorted_df.write.parquet(sorted_dir)
        write_kv_text(
            sorted_df.filter(~has_line_break("word")),
            output,
            "freq",
            "word",
            replace=True,
            rejects=rejects,
        )
    finally:
        sorted_df.unpersist()
    return read_with_row_numbers(spark, sorted_dir, pairs.schema)


def compare_runs(stored: DataFrame) -> DataFrame:
    """Return ``(run_id, word, old_cnt, new_cnt)`` for each word whose count differs from the previous run.

    Word comparison ignores ASCII case, and a missing word has a count of 0. Each line is emitted
    for both its own run and the next, so a single aggregation replaces a self-join.
    """
    runs = with_next_key(
        count_by_key(stored, "run_id", name="n_lines"), "run_id", "next_run_id"
    )
    counts = join_lookup(
        lower_key(valid_counts(stored)), runs, "run_id", weight="n_lines"
    )
    zero = F.lit(0).cast("bigint")
    stacked = F.stack(
        F.lit(2), "run_id", zero, "cnt", "next_run_id", "cnt", zero
    ).alias("run_id", "old_cnt", "new_cnt")
    first_run_id = stored.agg(F.min("run_id")).scalar()
    return (
        counts.select("word", stacked)
        .filter(F.col("run_id") > first_run_id)
        .groupBy("run_id", "word")
        .agg(
            exact_sum("old_cnt").alias("old_cnt"), exact_sum("new_cnt").alias("new_cnt")
        )
        .filter(F.col("old_cnt") != F.col("new_cnt"))
    )


def _load_stored_runs(
    spark: SparkSession, source: str, source_format: str | None, output: str
) -> DataFrame:
    stored = read_stored_runs(spark, source, source_format)
    validate_output_path(stored, output, replace=True, source=source)
    return stored


def _merge_runs(stored: DataFrame, output: str) -> DataFrame:
    agg_exprs = exact_sum("cnt").alias("cnt"), F.count_distinct("run_id").alias(
        "n_runs"
    )
    merged = materialize(
        lower_key(valid_counts(stored)).groupBy("word").agg(*agg_exprs)
    )
    writable = merged.filter(~has_line_break("word"))
    rejects = get_rejected_lines(stored, words_are_written=True)
    write_kv_text(
        writable,
        output,
        "word",
        "cnt",
        replace=True,
        rejects=rejects,
        order_by=["word"],
    )
    return merged
