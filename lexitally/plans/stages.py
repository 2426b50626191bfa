"""Multi-stage pipelines that run as a single plan or with materialized intermediate results."""

import posixpath
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.plans.chains import chain
from lexitally.sources import filesystem
from lexitally.sources.kv_text import read_kv_text, write_kv_text
from lexitally.sources.scratch import materialize, scratch_folder, scratch_scope

IntermediateFormat = Literal["parquet", "text"]


def materialize_stage(
    df: DataFrame, storage_format: IntermediateFormat = "parquet"
) -> DataFrame:
    """Write a stage's output to a scratch folder and read it back, preserving column types.

    The text format only supports key/value pairs. This blocks until the stage succeeds; call
    it inside a ``scratch_scope`` to clean up the folder after the next stage.
    """
    if storage_format == "parquet":
        return materialize(df)
    if storage_format != "text" or len(df.columns) != 2:
        raise ValueError(
            f"cannot hand on {df.schema.simpleString()} as {storage_format}"
        )
    folder = scratch_folder(df.sparkSession, "stage")
    write_kv_text(df, folder, *df.columns)
    return read_kv_text(df.sparkSession, folder, df.schema)


def run_stages(
    df: DataFrame,
    stages: Sequence[Callable[[DataFrame], DataFrame]],
    storage_format: IntermediateFormat | None = None,
) -> DataFrame:
    """Apply stages in order. By default they form one lazy plan.

    With ``storage_format`` they run eagerly, each reading the previous stage's materialized output.
    A failed stage stops the later ones, and intermediate results are cleaned up on success or failure.
    """
    # Build the full plan first to catch schema mismatches before any stage runs.
    lazy_df = chain(df, stages)
    if storage_format is None or len(stages) < 2:
        return lazy_df
    result_folder = scratch_folder(df.sparkSession, "result")
    with scratch_scope(df.sparkSession):
        for stage in stages[:-1]:
            df = materialize_stage(stage(df), storage_format)
        return materialize(stages[-1](df), result_folder)


def input_fingerprint(spark: SparkSession, source: str) -> str:
    """Return a digest of the source files' paths, sizes and modification times, without reading their content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source)
    )
    digest = F.hex(
        F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    )
    return files_df.agg(F.concat_ws("-", F.count("*"), digest)).first()[0]


def get_or_compute_stage(
    df: DataFrame, staging_dir: str, name: str, fingerprint: str
) -> str:
    """Return the stage's Parquet folder under ``staging_dir``, computing ``df`` only on a cache miss.

    A stage is complete once its folder contains a marker file with the input fingerprint.
    A folder with no marker, or with a marker for a different input, is never reused.
    """
    spark = df.sparkSession
    marker_name = f"_MADE_FROM_{fingerprint}"
    if marker_paths := filesystem.glob(spark, f"{staging_dir}/{name}-*/{marker_name}"):
        return f"{staging_dir.rstrip('/')}/{posixpath.basename(posixpath.dirname(marker_paths[0]))}"
    folder = filesystem.allocate_temp_folder(staging_dir, name)
    try:
        df.write.parquet(folder)
        filesystem.write_metadata_file(spark, f"{folder}/{marker_name}")
    except Exception:
        filesystem.remove_temp_folder(spark, folder)
        raise
    return folder
