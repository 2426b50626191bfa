"""Helpers for adding result columns to a DataFrame while preserving its other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``text``, to distinguish texts that share an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "result")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
