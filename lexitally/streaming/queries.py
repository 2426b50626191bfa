"""Run the streaming jobs over the historical data in a dataset folder, using stores in scratch space."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexitally.operators.batches import split_by_arrival_time
from lexitally.session import default_settings, preferred_settings
from lexitally.sources import filesystem
from lexitally.sources.file_tables import unpack_files
from lexitally.sources.scratch import scratch_folder, scratch_scope
from lexitally.sources.store import Store
from lexitally.sources.tables import SCHEMAS, load_table, load_text_table, table_path
from lexitally.streaming import counts, event_time
from lexitally.streaming.inputs import replay

_TEXT_BYTES_PER_STATE_PARTITION = 4 << 30


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update token counts incrementally as lines arrive."""
    return _run_until_caught_up(
        counts.keep_word_counts, spark, data_dir, "text_lines"
    ).read(counts.WORD_COUNTS)


def stream_word_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update word counts incrementally, deduplicating redelivered lines."""
    job = _with_state_partitions(counts.keep_distinct_line_counts, spark, data_dir)
    return _run_until_caught_up(job, spark, data_dir, "text_lines").read(
        counts.DISTINCT_LINE_COUNTS
    )


def stream_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the frequency histogram incrementally as lines arrive."""
    job = _with_state_partitions(counts.keep_frequency_histogram, spark, data_dir)
    return _run_until_caught_up(job, spark, data_dir, "text_lines").read(
        counts.HISTOGRAM
    )


def stream_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact signed totals per word as weighted tokens arrive."""
    return counts.read_weight_totals(
        _run_until_caught_up(
            counts.keep_weight_totals, spark, data_dir, "weighted_tokens"
        )
    )


def stream_hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time hour, rejecting lines that arrive too late."""
    return _run_until_caught_up(
        event_time.keep_hourly_counts, spark, data_dir, "text_lines"
    ).read(event_time.HOURLY_COUNTS)


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's ten most frequent words, updating earlier days when late lines arrive."""
    store = _run_until_caught_up(
        event_time.keep_daily_top_words, spark, data_dir, "text_lines", "listed_words"
    )
    return store.read(event_time.DAILY_TOP_WORDS)


def stream_watch_word_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a watch word occurs at least three times in a six-hour window."""
    job = _with_state_partitions(event_time.keep_watch_word_alerts, spark, data_dir)
    return _run_until_caught_up(
        job, spark, data_dir, "text_lines", "listed_words"
    ).read(event_time.ALERTS)


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the event time and position of each word's first occurrence."""
    return event_time.read_first_sightings(
        _run_until_caught_up(
            event_time.keep_first_sightings, spark, data_dir, "text_lines"
        )
    )


def stream_folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update word counts per folder as the raw input files arrive in batches."""
    store = Store(spark, scratch_folder(spark, "store"))
    landing_dir = scratch_folder(spark, "landing")
    with default_settings(spark, preferred_settings(spark)):
        for batch in split_by_arrival_time(
            load_text_table(spark, data_dir, "input_files"), "modified_at", n_batches=3
        ):
            unpack_files(batch, landing_dir)
            counts.watch_folder(spark, landing_dir, store)
    return store.read(counts.FOLDER_COUNTS)


def _with_state_partitions(
    job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> Callable:
    """Set a stateful job's ``state_partitions`` from the size of ``text_lines``, with at least one per core."""
    n_partitions = (
        filesystem.size_in_bytes(spark, table_path(data_dir, "text_lines"))
        // _TEXT_BYTES_PER_STATE_PARTITION
    )
    return partial(
        job, state_partitions=max(n_partitions, spark.sparkContext.defaultParallelism)
    )


def _run_until_caught_up(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    stream_table: str,
    *static_tables: str
) -> Store:
    """Run a job against a new store until it has processed all of ``stream_table``, and return the store."""
    store = Store(spark, scratch_folder(spark, "store"))
    with scratch_scope(spark):
        stream = replay(
            spark, table_path(data_dir, stream_table), SCHEMAS[stream_table]
        )
        job(
            stream,
            *(load_table(spark, data_dir, name) for name in static_tables),
            store
        ).awaitTermination()
    return store
