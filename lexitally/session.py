"""Spark session creation and configuration helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_settings_override_lock = threading.RLock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for this library. Any other session works too."""
    builder = SparkSession.builder.appName("lexitally").config(map=_STARTUP_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _apply_default_settings(spark, preferred_settings(spark))
    return spark


def preferred_settings(spark: SparkSession) -> dict[str, str]:
    """Return SQL settings that improve performance without affecting results."""
    return {
        # Tokens are ASCII by the time their case is folded, and loading the ICU case
        # tables takes several seconds per JVM.
        "spark.sql.icu.caseMappings.enabled": "false",
        # By default, a streaming query launches one listing task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, overriding existing values. A lock serializes concurrent overrides."""
    with _settings_override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
