"""Read raw text files as lines.

Files whose name starts with ``_`` or a dot are skipped; all others are read, regardless of their
folder names. ``.gz`` and ``.bz2`` files are decompressed, and a corrupt one fails the job.
LF, CR and CRLF end a line, a leading byte-order mark is dropped, and invalid UTF-8 becomes U+FFFD.

Most files use Spark's native reader. Files that it would skip, misidentify as compressed or, in
the case of bzip2, read without detecting corruption fall back to ``file_lines``.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, as_column
from lexitally.sources import filesystem
from lexitally.sources.file_lines import read_listed_files
from lexitally.sources.listing import list_files
from lexitally.sources.tables import ensure_scan_parallelism

_READER_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}
# By default a file stream ignores files that are a week older than the newest one.
UNLIMITED_FILE_AGE = "365000d"

# File names that Spark's native reader mishandles, and folders that it skips.
_UNSUPPORTED_NAME_PATTERN = (
    r"(?::|\.(?:_COPYING_|G[Zz]|gZ|(?i:bz2|deflate|gzip|lz4|lzo|snappy|zst|zstd))\z)"
)
_SKIPPED_FOLDER_PATTERN = (
    r"(?:\A|/)(?:_(?!(?:common_)?metadata)[^=/]*|\.[^/]*|[^/]*\._COPYING_)/"
)
_PARQUET_MAGIC_PREFIX = "PAR1\x15"


def read_text(spark: SparkSession, source: str) -> DataFrame:
    """Read a text file, folder or glob as ``(file_uri, line)``. Fails if the path does not exist."""
    lines = _read_native_lines(spark.read, source)
    fallback_files = list_fallback_files(spark, source)
    return (
        lines
        if fallback_files.isEmpty()
        else lines.union(read_listed_files(fallback_files).select(*lines.columns))
    )


def read_text_with_offsets(spark: SparkSession, source: str) -> DataFrame:
    """Read a text file, folder or glob as ``(file_path, file_id, byte_offset, line)``.

    ``file_path`` is relative to the source folder. ``file_id`` is its hash, so it is stable as
    new files arrive. On a hash collision, the path that sorts later is rehashed.
    """
    path_hash = F.xxhash64("file_path")
    collision_rank = F.row_number().over(
        Window.partitionBy(path_hash).orderBy("file_path")
    )
    file_id = (
        F.when(collision_rank == 1, path_hash)
        .otherwise(F.xxhash64("file_path", collision_rank))
        .alias("file_id")
    )
    files = list_files(spark, source).filter(~is_hidden("file_path"))
    return read_listed_files(
        files.select("file_path", file_id, "file_uri", "n_bytes")
    ).drop("file_uri")


def list_fallback_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``(file_uri, n_bytes)`` for the non-hidden files that need the fallback reader."""
    name = F.substring_index("file_path", "/", -1)
    needs_fallback = name.rlike(_UNSUPPORTED_NAME_PATTERN) | F.col("below_root").rlike(
        _SKIPPED_FOLDER_PATTERN
    )
    return (
        list_files(spark, source)
        .filter(~is_hidden(name) & needs_fallback)
        .select("file_uri", "n_bytes")
    )


def read_lines(
    spark: SparkSession,
    source: str,
    source_format: str | None = None,
    *,
    positions: bool = False,
) -> DataFrame:
    """Read a job's input, which has at least a ``line`` column. Fails if Parquet data is read as text.

    Args:
        source_format: ``parquet`` or ``text``. By default only a path ending in ``.parquet`` is read as Parquet.
        positions: Whether to add the ``file_id`` and ``byte_offset`` columns to raw text.
    """
    if is_parquet_source(source, source_format):
        return ensure_scan_parallelism(spark.read.parquet(source), source)
    return fail_on_parquet_content(
        (
            read_text_with_offsets(spark, source)
            if positions
            else read_text(spark, source)
        ),
        source,
    )


def is_parquet_source(source: str, source_format: str | None) -> bool:
    """Return whether a source should be read as Parquet rather than as text."""
    if source_format not in (None, "parquet", "text"):
        raise ValueError(f"the format must be parquet or text, not {source_format}")
    return (
        source_format == "parquet"
        if source_format
        else source.rstrip("/").endswith(".parquet")
    )


def fail_on_parquet_content(lines: DataFrame, source: str) -> DataFrame:
    """Fail the query if a ``line`` starts with the Parquet magic bytes."""
    error = F.raise_error(
        F.lit(f"{source} holds Parquet files, not text; give its format as parquet")
    )
    return lines.filter(
        F.when(F.col("line").startswith(_PARQUET_MAGIC_PREFIX), error).otherwise(True)
    )


def is_hidden(path: ColumnOrName) -> Column:
    """Return true if the file name starts with ``_`` or a dot. Readers skip such files."""
    name = F.substring_index(path, "/", -1)
    return name.startswith("_") | name.startswith(".")


def relative_path(spark: SparkSession, file_uri: ColumnOrName, folder: str) -> Column:
    """Decode a percent-encoded file URI into a path relative to ``folder``."""
    prefix = filesystem.uri_to_path(filesystem.to_uri(spark, folder)).rstrip("/") + "/"
    encoded = F.regexp_replace(as_column(file_uri), "^[^:/]+:(//[^/]*)?", "")
    # Escape plus signs, because url_decode assumes form encoding and would turn them into spaces.
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(prefix) + 1))


def _read_native_lines(reader: DataFrameReader, source: str) -> DataFrame:
    # Spark already skips most hidden files, but not those whose name contains an equals sign.
    name = F.col("_metadata.file_name")
    text = (
        reader.options(**_READER_OPTIONS)
        .text(source)
        .filter(~is_hidden(name) & ~name.rlike(_UNSUPPORTED_NAME_PATTERN))
    )
    return text.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.make_valid_utf8("value").alias("line"),
    )
