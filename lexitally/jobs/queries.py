"""Entry points that run the batch jobs on a dataset folder's tables and write output to scratch space."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs import (
    audits,
    counting,
    feed_histograms,
    file_changes,
    incremental,
    sorting,
    stored_runs,
    text_folders,
)
from lexitally.operators.aggregates import total_shard_sets
from lexitally.operators.pairs import drop_null_pairs
from lexitally.session import default_settings
from lexitally.sources.file_tables import unpack_files
from lexitally.sources.scratch import scratch_folder
from lexitally.sources.store import Store
from lexitally.sources.stored_counts import export_runs
from lexitally.sources.tables import load_table, load_text_table, table_path
from lexitally.sources.text_files import relative_path

_N_BATCHES = 3


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lower-cased tokens and write the counts as sorted key/value text."""
    return _run_job(counting.word_count, spark, data_dir)


def weighted_word_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum a seeded random weight over the occurrences of every lower-cased token."""
    return _run_job(counting.weighted_word_sum, spark, data_dir)


def word_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct tokens at each frequency."""
    return _run_job(counting.word_frequency_histogram, spark, data_dir)


def upper_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upper-cased tokens and write the counts as sorted key/value text."""
    return _run_job(counting.upper_word_count, spark, data_dir)


def cumulative_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that sort at or before each upper-cased token."""
    return _run_job(counting.cumulative_word_count, spark, data_dir)


def staged_word_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage word counts as text, then build the frequency histogram from them."""
    return _run_job(counting.staged_word_histogram, spark, data_dir)


def cumulative_number_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of the integers in the text output of the running word totals."""
    return _run_job(counting.cumulative_number_histogram, spark, data_dir)


def shard_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-file partial counts of upper-cased tokens without merging them."""
    return _run_job(counting.shard_partial_counts, spark, data_dir)


def genre_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored per-file word counts by genre."""
    file_genres = load_table(spark, data_dir, "file_genres").dropna()
    return total_shard_sets(
        shard_partial_counts(spark, data_dir),
        file_genres,
        shard="file_id",
        label="genre",
    )


def folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lower-cased tokens directly from the raw input files."""
    folder = unpack_files(load_text_table(spark, data_dir, "input_files"))
    return counting.word_count(spark, folder, scratch_folder(spark, "output"))


def folder_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of upper-cased tokens within each raw input file."""
    folder = unpack_files(load_text_table(spark, data_dir, "input_files"))
    totals = counting.folder_cumulative_counts(
        spark, folder, scratch_folder(spark, "output")
    )
    return totals.select(
        relative_path(spark, "file_uri", folder).alias("file_path"),
        "word",
        "running_cnt",
    )


def ingest_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw input files into a stored table of lines, keyed by file and byte offset."""
    folder = unpack_files(load_text_table(spark, data_dir, "input_files"))
    return text_folders.ingest_text_folder(
        spark, folder, scratch_folder(spark, "output")
    )


def search_text_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw input files and return the ten most relevant files for each watch list entry."""
    folder = unpack_files(load_text_table(spark, data_dir, "input_files"))
    watch_list = load_table(spark, data_dir, "listed_words").filter(
        F.col("list_name") == "watch"
    )
    search_queries = watch_list.select(F.col("word").alias("search"))
    return text_folders.search_text_folder(
        spark, folder, scratch_folder(spark, "index"), search_queries
    )


def count_merge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, merge the counts with all stored runs, and build a frequency histogram of the totals."""
    runs_dir, merged_dir, histogram_dir = (
        scratch_folder(spark, label) for label in ("runs", "merged", "histogram")
    )
    export_runs(load_table(spark, data_dir, "count_lines"), runs_dir)
    return stored_runs.count_merge_histogram(
        spark, table_path(data_dir, "text_lines"), runs_dir, merged_dir, histogram_dir
    )


def histogram_from_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency histogram of each stored run, saving invalid lines as rejects."""
    return _run_job(
        stored_runs.histogram_from_stored_counts, spark, data_dir, "count_lines"
    )


def merge_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored runs case-insensitively into one folder of sorted counts."""
    return _run_job(stored_runs.merge_stored_runs, spark, data_dir, "count_lines")


def compare_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words that were added, removed or changed count between consecutive stored runs."""
    return stored_runs.compare_runs(load_table(spark, data_dir, "count_lines"))


def sort_by_int_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Globally sort the lines of all stored runs by count across multiple text files."""
    return _run_job(stored_runs.sort_by_count, spark, data_dir, "count_lines")


def sort_by_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Globally sort the unmerged shard counts by word, in byte order, across multiple files."""
    counts = drop_null_pairs(
        load_table(spark, data_dir, "shard_counts"), "word", "n"
    ).select("word", "n")
    return sorting.sort_table(counts, ["word", "n"], scratch_folder(spark, "output"))


def audit_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files are hidden, empty, corrupt or incorrectly encoded, along with their line counts."""
    return audits.audit_file_table(load_table(spark, data_dir, "input_files"))


def audit_input_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``audit_input_files`` report directly from the filesystem, for files of any size."""
    return audits.audit_folder(
        spark, unpack_files(load_text_table(spark, data_dir, "input_files"))
    )


def audit_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored run for malformed lines, duplicate words and sort order violations."""
    return audits.audit_stored_runs(load_table(spark, data_dir, "count_lines"))


def resume_feed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each feed's word counts, then resume from them to build a histogram per feed."""
    source = table_path(data_dir, "text_lines")
    staging_dir = scratch_folder(spark, "staging")
    feed_histograms.stage_feed_counts(spark, source, staging_dir)
    return feed_histograms.feed_histograms(
        spark, source, staging_dir, scratch_folder(spark, "output")
    )


def merge_word_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored count table incrementally by merging batches of lines in arrival order."""
    store = Store(spark, scratch_folder(spark, "store"))
    lines = load_text_table(spark, data_dir)
    # Each batch covers a contiguous range of the table, so each range needs one input split per core.
    min_partitions = str(_N_BATCHES * spark.sparkContext.defaultParallelism)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions}):
        incremental.merge_new_lines(store, lines, _N_BATCHES)
    return store.read(incremental.WORD_TOTALS)


def upsert_counts_from_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the file change log in batches and return the stored word counts of the files that still exist."""
    store = Store(spark, scratch_folder(spark, "store"))
    file_changes.apply_change_log(store, load_table(spark, data_dir, "file_changes"))
    return store.read(file_changes.FILE_WORD_COUNTS)


def backfill_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily word counts from on-time lines, then backfill the late-arriving lines."""
    store = Store(spark, scratch_folder(spark, "store"))
    lines = load_text_table(spark, data_dir)
    incremental.load_daily_counts(store, "history", lines)
    incremental.backfill_late_lines(store, "history", lines)
    return incremental.read_daily_counts(store)


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    table: str = "text_lines",
) -> DataFrame:
    return job(spark, table_path(data_dir, table), scratch_folder(spark, "output"))
