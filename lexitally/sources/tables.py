"""Schemas and loaders for a dataset folder, where table ``name`` is stored at ``name.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources import filesystem

SCHEMAS = {
    "text_lines": (
        "file_id bigint, byte_offset bigint, feed string, line string, written_at timestamp, received_at timestamp"
    ),
    "input_files": "file_path string, file_bytes binary, modified_at timestamp",
    "file_changes": (
        "change_id bigint, file_path string, changed_at timestamp, batch_no int, is_deleted boolean, body string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "count_lines": "run_id bigint, line_no bigint, line string",
    "weighted_tokens": "word string, weight bigint",
    "shard_counts": "shard string, word string, n int",
    "number_tokens": "num int, n int",
    "file_genres": "file_id bigint, genre string",
    "listed_words": "word string, list_name string",
}

# Spark's minimum input split size, and the file size below which a shuffle costs more than it saves.
_SPLIT_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 2 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_text_table(
    spark: SparkSession, data_dir: str, name: str = "text_lines"
) -> DataFrame:
    """Read a table with enough parallelism for tokenization, which costs far more than the scan."""
    return ensure_scan_parallelism(
        load_table(spark, data_dir, name), table_path(data_dir, name)
    )


def ensure_scan_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition the scan of a single Parquet file if it would leave most cores idle.

    Each row group is read by one task. A multi-file table, or a file with enough row
    groups, is returned unchanged, so this never shuffles a large corpus.
    """
    spark = df.sparkSession
    if not filesystem.is_file(spark, path):
        return df
    size = filesystem.size_in_bytes(spark, path)
    if size < _MIN_REPARTITION_BYTES:
        return df
    n_scan_tasks = min(
        filesystem.count_row_groups(spark, path), math.ceil(size / _SPLIT_BYTES)
    )
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * n_scan_tasks < n_cores else df
