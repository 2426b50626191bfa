"""Jobs that ingest, index and search folders of raw text files."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.analytics.relevance import build_search_index, search_index
from lexitally.sources.outputs import validate_output_path
from lexitally.sources.scratch import materialize, scratch_scope
from lexitally.sources.text_files import read_text_with_offsets


def ingest_text_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest raw files into a new Parquet folder with the schema ``(file_path, file_id, byte_offset, line)``.

    The index, cluster, topic and genre jobs can consume this table directly.
    """
    with scratch_scope(spark):
        lines = read_text_with_offsets(spark, source)
        validate_output_path(lines, output, replace=False)
        return materialize(lines, output)


def index_text_folder(spark: SparkSession, source: str, index: str) -> None:
    """Build a search index in a new folder so the raw files can be searched without rereading them."""
    with scratch_scope(spark):
        build_search_index(read_text_with_offsets(spark, source), index)


def search_text_folder(
    spark: SparkSession, source: str, index: str, search_queries: DataFrame
) -> DataFrame:
    """Index raw files into a new folder, then run the queries in the ``search`` column against the index."""
    index_text_folder(spark, source, index)
    return search_index(spark, index, search_queries)
