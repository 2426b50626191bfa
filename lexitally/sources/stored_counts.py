"""Parse the ``word<TAB>count`` lines stored by earlier counting runs.

Stored runs are a table of ``(run_id, line_no, line)``, or folders of key/value text. A line is
valid if everything after its first tab is ASCII digits that fit a signed 64-bit count. Nothing
is trimmed, and a numeric word is never parsed as a count.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import parse_integer
from lexitally.functions.text import has_line_break
from lexitally.sources.file_lines import read_listed_files
from lexitally.sources.kv_text import BYTE_ORDER_MARK, extract_key, extract_value
from lexitally.sources.listing import base_folder, list_files
from lexitally.sources.tables import SCHEMAS
from lexitally.sources.text_files import is_parquet_source, fail_on_parquet_content


def read_stored_runs(
    spark: SparkSession, source: str, source_format: str | None = None
) -> DataFrame:
    """Read stored runs from a Parquet table or from the output folders of counting jobs.

    For text input, each folder under ``source`` (which may be a glob) is a run, and its path is the
    ``run_id``. ``file_path`` and ``byte_offset`` then replace ``line_no``. Marker files and hidden
    subfolders, such as the one holding a job's rejected lines, are skipped.
    """
    if is_parquet_source(source, source_format):
        return spark.read.schema(SCHEMAS["count_lines"]).parquet(source)
    is_hidden = F.col("below_root").rlike(r"(\A|/)[_.]") | F.col("file_path").rlike(
        r"(\A|/)[_.][^/]*\z"
    )
    path = F.concat_ws(
        "/",
        F.lit(posixpath.basename(base_folder(spark, source).rstrip("/"))),
        "file_path",
    )
    run_id = F.regexp_extract(path, "(?s)(.*)/", 1).alias("run_id")
    files = (
        list_files(spark, source)
        .filter(~is_hidden)
        .select(run_id, "file_path", "file_uri", "n_bytes")
    )
    return fail_on_parquet_content(read_listed_files(files).drop("file_uri"), source)


def export_runs(runs: DataFrame, folder: str) -> None:
    """Write the non-null lines of ``runs`` as text to a new folder, partitioned by ``run_id``."""
    lines = runs.select("run_id", "line").dropna()
    starts_with_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    lines.filter(~starts_with_bom).write.partitionBy("run_id").text(folder)
    # Readers strip U+FEFF at the start of a file, so a line starting with it gets its own file and an extra BOM.
    escaped = lines.filter(starts_with_bom).withColumn(
        "line", F.concat(F.lit(BYTE_ORDER_MARK), "line")
    )
    escaped.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
        "run_id"
    ).text(folder)


def parse_counts(runs: DataFrame) -> DataFrame:
    """Parse each line into ``word`` and ``cnt`` columns; ``cnt`` is null if the line is invalid."""
    return runs.withColumns(
        {
            "word": extract_key("line"),
            "cnt": parse_integer(extract_value("line"), "bigint"),
        }
    )


def valid_counts(runs: DataFrame) -> DataFrame:
    """Return the valid lines, with ``line`` replaced by ``word`` and ``cnt``."""
    return parse_counts(runs).filter(F.col("cnt").isNotNull()).drop("line")


def get_rejected_lines(runs: DataFrame, *, words_are_written: bool) -> DataFrame:
    """Return the invalid lines with their original columns and a rejection ``reason``.

    Set ``words_are_written`` for jobs that write words as text, to also reject words containing a line break.
    """
    reason = (
        F.when(F.col("cnt").isNotNull(), "line_break_in_word")
        .when(F.col("line").isNull(), "null_line")
        .when(~F.col("line").contains("\t"), "no_tab")
        .when(extract_value("line").rlike(r"\A\d+\z"), "count_beyond_64_bits")
        .otherwise("count_not_digits")
    )
    rejected = parse_counts(runs).filter(
        F.col("cnt").isNull() | (F.lit(words_are_written) & has_line_break("line"))
    )
    return rejected.select(*runs.columns, reason.alias("reason"))
