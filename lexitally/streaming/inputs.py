"""Read Parquet tables as streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexitally.sources.scratch import scratch_folder
from lexitally.sources.text_files import UNLIMITED_FILE_AGE


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the given schema."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: StructType | str, n_batches: int = 3
) -> DataFrame:
    """Stream an existing Parquet table in about ``n_batches`` batches, to backfill a store.

    A file stream reads whole files, so only a table with enough files is read in place. Any
    other table is first copied, without a shuffle, into smaller files in scratch space.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(2, n_batches):
        path = scratch_folder(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (n_batches * max(1, df.rdd.getNumPartitions()))
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_table_stream(
        spark, path, schema, math.ceil(len(df.inputFiles()) / n_batches)
    )
