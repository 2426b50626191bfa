"""Command-line interface. Each command maps to a library function and takes the same arguments.

DataFrame arguments are paths to Parquet or, for lines, to raw text. Store arguments are
folder paths. A failed job raises an exception, so the process exits with a non-zero status.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexitally.analytics import relevance, search, sketches
from lexitally.catalog import dataset_queries
from lexitally.jobs import (
    audits,
    counting,
    feed_histograms,
    file_changes,
    incremental,
    stored_runs,
    text_folders,
)
from lexitally.models import clusters, followers, genres, topics, word_vectors
from lexitally.session import get_session
from lexitally.sources.outputs import write_table
from lexitally.sources.store import Store
from lexitally.sources.tables import SCHEMAS
from lexitally.sources.text_files import read_lines
from lexitally.streaming import counts, event_time
from lexitally.streaming.inputs import read_table_stream


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a dataset folder and write its result to a new Parquet folder."""
    queries = dataset_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}; choose from {', '.join(queries)}")
    write_table(queries[name](spark, data_dir), output)


def audit_folder(spark: SparkSession, folder: str, output: str) -> None:
    """Audit every file under a folder and write the report to a new Parquet folder."""
    write_table(audits.audit_folder(spark, folder), output)


def search_index(
    spark: SparkSession, index: str, searches: Sequence[str], k: int = 10
) -> None:
    """Print the most relevant indexed files for each search, with their first matching line."""
    hits = relevance.search_index(
        spark, index, spark.createDataFrame(zip(searches), "search string"), k
    )
    for hit in hits.orderBy("search", "hit_no").collect():
        print(*hit, sep="\t")


def list_outdated(store: Store) -> None:
    """Print a store's outdated folders, which are safe to delete while no job is writing to the store."""
    for folder in store.outdated_folders():
        print(folder)


_BATCH_JOBS = (
    counting.word_count,
    counting.upper_word_count,
    counting.weighted_word_sum,
    counting.word_frequency_histogram,
    counting.staged_word_histogram,
    counting.cumulative_word_count,
    counting.cumulative_number_histogram,
    counting.folder_cumulative_counts,
    counting.shard_partial_counts,
    feed_histograms.feed_histograms,
    stored_runs.histogram_from_stored_counts,
    stored_runs.merge_stored_runs,
    stored_runs.sort_by_count,
    stored_runs.count_merge_histogram,
    text_folders.ingest_text_folder,
    text_folders.index_text_folder,
    search_index,
    incremental.merge_line_batch,
    incremental.merge_new_lines,
    incremental.load_daily_counts,
    incremental.backfill_late_lines,
    incremental.replace_days,
    file_changes.apply_change_log,
    counts.watch_folder,
    list_outdated,
    search.build_inverted_index,
    sketches.store_vocabulary_sketches,
    sketches.store_count_sketch,
    followers.train_next_word_model,
    genres.classify_genres,
    clusters.cluster_files,
    topics.learn_topics,
    word_vectors.learn_word_vectors,
    audit_folder,
    query,
)
# Maps each streaming job to its input table. The job's first argument is the Parquet folder to watch.
_STREAMING_JOBS = {
    counts.keep_word_counts: "text_lines",
    counts.keep_distinct_line_counts: "text_lines",
    counts.keep_frequency_histogram: "text_lines",
    counts.keep_weight_totals: "weighted_tokens",
    event_time.keep_hourly_counts: "text_lines",
    event_time.keep_daily_top_words: "text_lines",
    event_time.keep_watch_word_alerts: "text_lines",
    event_time.keep_first_sightings: "text_lines",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job to completion."""
    cli_args = vars(_build_parser().parse_args(argv))
    job = cli_args.pop("job")
    spark = get_session()
    result = job(
        **{
            parameter.name: _resolve_argument(spark, job, parameter, cli_args)
            for parameter in _get_parameters(job)
        }
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lexitally", description="Word-frequency analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*_BATCH_JOBS, *_STREAMING_JOBS):
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in _get_parameters(job):
            if parameter.annotation is not SparkSession:
                _add_argument(command, parameter)
        if job in _STREAMING_JOBS:
            command.add_argument("--files-per-batch", type=int)
        elif any(parameter.name == "lines" for parameter in _get_parameters(job)):
            command.add_argument("--source-format", choices=["parquet", "text"])
    return parser


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        command.add_argument(
            parameter.name, nargs="+" if parameter.annotation == Sequence[str] else None
        )
    elif parameter.annotation is bool:
        command.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        command.add_argument(
            option,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _resolve_argument(
    spark: SparkSession, job: Callable, parameter: inspect.Parameter, cli_args: dict
) -> object:
    if parameter.annotation is SparkSession:
        return spark
    value = cli_args[parameter.name]
    if parameter.annotation is Store:
        return Store(spark, value)
    if parameter.annotation is not DataFrame:
        return value
    if job in _STREAMING_JOBS and parameter == _get_parameters(job)[0]:
        return read_table_stream(
            spark, value, SCHEMAS[_STREAMING_JOBS[job]], cli_args["files_per_batch"]
        )
    if parameter.name == "lines":
        return read_lines(spark, value, cli_args["source_format"], positions=True)
    return spark.read.parquet(value)


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())
