"""Output path validation, Parquet writes and globally sorted output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitally.functions.columns import ColumnOrName
from lexitally.session import shuffle_partitions
from lexitally.sources import filesystem

# Part file numbers have five digits; beyond that, file name order no longer matches row order.
MAX_SORTED_FILES = 100_000


def validate_output_path(
    df: DataFrame, output: str, *, replace: bool, source: str | None = None
) -> None:
    """Fail fast if a result derived from ``df`` cannot safely be written to ``output``.

    An existing folder requires ``replace``. Even then, it must not overlap a match of ``source``
    or contain any input file of ``df``, since Spark would delete that input on overwrite.
    """
    spark = df.sparkSession
    if not filesystem.exists(spark, output):
        return
    if not replace:
        raise FileExistsError(f"output folder {output} already exists")
    output_uri = filesystem.to_uri(spark, output)
    roots = (
        [uri for uri, _, _ in filesystem.glob_status(spark, source)] if source else []
    )
    is_within_source = any(
        filesystem.is_within_folder(output_uri, root) for root in roots
    )
    if is_within_source or any(
        filesystem.is_within_folder(uri, output_uri) for uri in roots + df.inputFiles()
    ):
        raise ValueError(
            f"output folder {output} holds the input and cannot be replaced"
        )


def save_mode(replace: bool) -> str:
    """Return the Spark save mode for the ``replace`` flag."""
    return "overwrite" if replace else "errorifexists"


def write_table(
    df: DataFrame,
    output: str,
    *,
    replace: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet, adding a ``_SUCCESS`` marker on completion."""
    validate_output_path(df, output, replace=replace)
    writer = df.write.mode(save_mode(replace)).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(output)


def sort_globally(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so its output is ordered both within and across part files.

    Ties are broken by source partition ID, which lets a skewed key span several files.
    If ``n_files`` is omitted, Spark chooses the file count based on data size.
    """
    if n_files is None and shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES:
        n_files = MAX_SORTED_FILES
    partition_args = [] if n_files is None else [min(n_files, MAX_SORTED_FILES)]
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*partition_args, *order_by, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def read_with_row_numbers(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    output_col: str = "row_no",
) -> DataFrame:
    """Read Parquet files sorted with ``sort_globally``, adding a 1-based global row number.

    The row number is derived from the row's index in its file plus the row counts of all
    preceding files, so the data rows are not shuffled. The broadcast offset table has one
    row per file, at most ``MAX_SORTED_FILES``.
    """
    source_df = spark.read.schema(schema).parquet(folder)
    indexed_df = source_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    row_counts = indexed_df.groupBy("_file").count()
    offsets = row_counts.select(
        "_file",
        (F.sum("count").over(Window.orderBy("_file")) - F.col("count")).alias("_start"),
    )
    row_number = F.col("_start") + F.col("_index") + 1
    return indexed_df.join(F.broadcast(offsets), "_file").select(
        row_number.alias(output_col), *source_df.columns
    )
