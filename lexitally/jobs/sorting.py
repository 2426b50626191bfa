"""Global sort of a table across multiple output files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lexitally.session import shuffle_partitions
from lexitally.sources.outputs import sort_globally, read_with_row_numbers, write_table


def sort_table(
    df: DataFrame, order_by: Sequence[str], output: str, *, files: int | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet folder, globally sorted across files in file name order.

    Strings sort by their UTF-8 bytes and numbers by value. Unlike key/value text, Parquet can
    store any key. Returns the rows with a leading ``row_no`` column giving their position in the output.
    """
    spark = df.sparkSession
    write_table(
        sort_globally(df, order_by, files or max(2, shuffle_partitions(spark))), output
    )
    return read_with_row_numbers(spark, output, df.schema)
