"""Key/value text: one ``key<TAB>value`` line per pair, with no header, quoting or escaping.

Spark's CSV format is unsuitable because it quotes empty strings on write
and reads them back as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from lexitally.functions.columns import ColumnOrName
from lexitally.functions.numbers import parse_integer
from lexitally.functions.text import has_line_break
from lexitally.session import shuffle_partitions
from lexitally.sources import filesystem
from lexitally.sources.outputs import (
    MAX_SORTED_FILES,
    validate_output_path,
    sort_globally,
    save_mode,
)

# The leading underscore makes text readers skip this subfolder.
_REJECTS_FOLDER = "_rejects"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id stores the row index within each partition in its low 33 bits.
_ROW_IDS_PER_PARTITION = 1 << 33


def extract_key(line: ColumnOrName) -> Column:
    """Return the text before the first tab, or the whole line if there is no tab."""
    return F.substring_index(line, "\t", 1)


def extract_value(line: ColumnOrName) -> Column:
    """Return the text after the first tab, including later tabs, or an empty string if there is no tab."""
    return F.substr(line, F.length(extract_key(line)) + 2)


def split_kv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each non-null line into ``kv_key``, ``kv_value`` and ``num`` (the value as an integer)."""
    fields = {"kv_key": extract_key(line_col), "kv_value": extract_value(line_col)}
    pairs = lines.filter(F.col(line_col).isNotNull()).withColumns(fields).drop(line_col)
    return pairs.withColumn("num", parse_integer("kv_value", "bigint", signed=True))


def read_kv_text(
    spark: SparkSession, source: str, schema: StructType | str
) -> DataFrame:
    """Read key/value text with an explicit schema. A field that cannot be parsed fails the job.

    The first two fields of ``schema`` are the key and the value. Any others are partition
    columns, read from the names of ``name=value`` subfolders.
    """
    key, value, *partition_fields = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    lines = spark.read.schema(
        StructType([StructField("_line", StringType()), *partition_fields])
    ).text(source)
    return lines.select(
        _parse_field(extract_key("_line"), key),
        _parse_field(extract_value("_line"), value),
        *lines.columns[1:],
    )


def write_kv_text(
    df: DataFrame,
    output: str,
    key: str,
    value: str,
    *,
    replace: bool = False,
    rejects: DataFrame | None = None,
    order_by: Sequence[ColumnOrName] = (),
    files: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write two columns as key/value text, adding a ``_SUCCESS`` marker on completion.

    Rows that the format cannot represent fail the job; filter them out with ``split_writable``.

    Args:
        replace: Overwrite an existing folder instead of failing, unless it contains the input.
        rejects: Rejected rows to store with the output, readable with ``read_rejects``.
        order_by: Columns to sort by, both within and across files.
        files: Number of sorted files to write. The default depends on the data.
        partition_by: Columns to partition the output by, as ``name=value`` subfolders.
    """
    for output_df in (df,) if rejects is None else (df, rejects):
        validate_output_path(output_df, output, replace=replace)
    if order_by:
        df = sort_globally(df, [*partition_by, *order_by], files)
    reason = _rejection_reason(key, value, in_subfolders=bool(partition_by))
    write_error = F.raise_error(
        F.concat(F.lit("cannot write key/value text: "), reason)
    )
    line = F.when(
        reason.isNull(), F.concat_ws("\t", _as_text(key), _as_text(value))
    ).otherwise(write_error)
    lines = df.select(line.alias("_line"), *partition_by)
    # The partition column ordering must stay visible to the writer, or it adds its own unstable sort.
    writer = (lines if partition_by else _escape_leading_bom(lines)).write.mode(
        save_mode(replace)
    )
    writer = writer.options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    ).partitionBy(*partition_by)
    writer.option(_SUCCESS_MARKER_CONF, rejects is None).text(output)
    if rejects is not None:
        rejects.write.parquet(f"{output}/{_REJECTS_FOLDER}")
        filesystem.write_metadata_file(df.sparkSession, f"{output}/_SUCCESS")


def split_writable(df: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows writable as key/value text and rejected rows with a ``reason`` column."""
    reason = _rejection_reason(key, value)
    return df.filter(reason.isNull()), df.filter(reason.isNotNull()).withColumn(
        "reason", reason
    )


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Read the rejected rows stored in a key/value text output folder."""
    return spark.read.parquet(f"{output}/{_REJECTS_FOLDER}/*.parquet")


def write_sorted_pairs(
    pairs: DataFrame, output: str, *, replace: bool = False, in_ranges: bool = False
) -> DataFrame:
    """Write a two-column DataFrame as key/value text sorted by key, then read it back.

    Set ``in_ranges`` if the input is already range-partitioned by key, to avoid a shuffle.
    """
    key, value = pairs.columns
    if in_ranges and shuffle_partitions(pairs.sparkSession) <= MAX_SORTED_FILES:
        write_kv_text(
            pairs.sortWithinPartitions(key), output, key, value, replace=replace
        )
    else:
        write_kv_text(pairs, output, key, value, replace=replace, order_by=[key])
    return read_kv_text(pairs.sparkSession, output, pairs.schema)


def _as_text(col_name: str) -> Column:
    return F.col(col_name).cast("string")


def _rejection_reason(
    key_col: str, value_col: str, *, in_subfolders: bool = False
) -> Column:
    key = _as_text(key_col)
    value = _as_text(value_col)
    return (
        F.when(key.isNull(), "null_key")
        .when(value.isNull(), "null_value")
        .when(key.contains("\t"), "tab_in_key")
        .when(has_line_break(key), "line_break_in_key")
        .when(has_line_break(value), "line_break_in_value")
        .when(
            F.lit(in_subfolders) & key.startswith(BYTE_ORDER_MARK),
            "byte_order_mark_in_key",
        )
    )


def _escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Prepend a BOM when a file's first key starts with U+FEFF, so BOM stripping leaves the key intact.

    This assumes each task writes one file, which does not hold for partitioned output.
    """
    # The no-op explode is an optimization barrier. It stops the optimizer from evaluating an
    # in-memory table's rows, and therefore their IDs, before they are split into partitions.
    barrier_df = lines.withColumn("_line", F.explode(F.array("_line")))
    line = F.col("_line")
    is_first_row = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    escaped_line = F.when(
        is_first_row & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    )
    return barrier_df.withColumn("_line", escaped_line.otherwise(line))


def _parse_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    type_name = field.dataType.simpleString()
    is_integer = isinstance(field.dataType, IntegralType)
    parsed = (
        parse_integer(text, type_name, signed=True)
        if is_integer
        else text.try_cast(field.dataType)
    )
    parse_error = F.raise_error(
        F.concat(F.lit(f"{field.name} is not a valid {type_name}: "), text)
    )
    return F.coalesce(parsed, parse_error).alias(field.name)
