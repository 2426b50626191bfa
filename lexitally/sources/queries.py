"""Queries that apply the readers and writers to the tables in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.file_tables import unpack_files
from lexitally.sources.kv_text import (
    read_kv_text,
    split_kv_lines,
    split_writable,
    write_kv_text,
)
from lexitally.sources.scratch import scratch_folder
from lexitally.sources.tables import load_table, load_text_table
from lexitally.sources.text_files import read_text, relative_path


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw input files into one row per line, with its source file path."""
    folder = unpack_files(load_text_table(spark, data_dir, "input_files"))
    lines = read_text(spark, folder)
    return lines.select(
        relative_path(spark, "file_uri", folder).alias("file_path"), "line"
    )


def kv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored line at its first tab and parse the value as an integer where possible."""
    return split_kv_lines(load_table(spark, data_dir, "count_lines"))


def kv_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the weighted tokens through key/value text, storing unwritable rows as rejects."""
    tokens = load_table(spark, data_dir, "weighted_tokens")
    output = scratch_folder(spark, "pairs")
    valid_df, rejected_df = split_writable(tokens, "word", "weight")
    write_kv_text(valid_df, output, "word", "weight", rejects=rejected_df)
    return read_kv_text(spark, output, tokens.schema)
