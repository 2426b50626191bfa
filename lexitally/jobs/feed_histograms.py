"""Per-feed frequency histograms, built in two persisted stages so the job can resume after a restart."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.aggregates import count_tokens, frequency_histogram
from lexitally.plans.stages import get_or_compute_stage, input_fingerprint
from lexitally.sources import filesystem
from lexitally.sources.outputs import validate_output_path, write_table
from lexitally.sources.tables import ensure_scan_parallelism

_log = logging.getLogger(__name__)


def stage_feed_counts(spark: SparkSession, source: str, staging: str) -> str:
    """Run stage one: write per-feed word counts under ``staging`` unless they exist, and return their path."""
    lines = ensure_scan_parallelism(_read_feeds(spark, source), source)
    return get_or_compute_stage(
        count_tokens(lines, "feed"),
        staging,
        "feed-counts",
        input_fingerprint(spark, source),
    )


def feed_histograms(
    spark: SparkSession, source: str, staging: str, output: str
) -> DataFrame:
    """Write ``(feed, freq, n_words)`` as Parquet from a ``(feed, line)`` table, resuming an interrupted run.

    To resume, rerun the job with the same ``staging``: completed counts for the same input
    are reused without rescanning the text. On success the staged counts are deleted, unless
    an earlier process wrote them, in which case their path is only logged.
    """
    validate_output_path(_read_feeds(spark, source), output, replace=True)
    staged_path = stage_feed_counts(spark, source, staging)
    histograms = frequency_histogram(
        spark.read.schema("feed string, cnt bigint").parquet(staged_path), "feed"
    )
    write_table(histograms, output, replace=True)
    if not filesystem.remove_temp_folder(spark, staged_path):
        _log.warning(
            "the counts that an earlier process staged in %s are no longer needed",
            staged_path,
        )
    return spark.read.schema(histograms.schema).parquet(output)


def _read_feeds(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema("feed string, line string").parquet(source)
