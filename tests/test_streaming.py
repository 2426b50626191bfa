"""Tests for streaming jobs, including restarts and failure recovery."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from lexitally.cli import main
from lexitally.sources.store import Store
from lexitally.sources.tables import SCHEMAS
from lexitally.streaming import counts, event_time, queries
from lexitally.streaming.inputs import replay, read_table_stream
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import (
    CORRUPT_FILES,
    MAX_LONG,
    START,
    at,
    write_files,
    write_parquet,
)
from tests.support.plans import recorded_plans

# Maps each query with reference SQL to its job, input tables (streaming source first) and result reader.
JOBS = {
    queries.stream_word_count: (
        counts.keep_word_counts,
        ["text_lines"],
        counts.WORD_COUNTS,
    ),
    queries.stream_word_count_once: (
        counts.keep_distinct_line_counts,
        ["text_lines"],
        counts.DISTINCT_LINE_COUNTS,
    ),
    queries.stream_frequency_histogram: (
        counts.keep_frequency_histogram,
        ["text_lines"],
        counts.HISTOGRAM,
    ),
    queries.stream_weight_totals: (
        counts.keep_weight_totals,
        ["weighted_tokens"],
        counts.read_weight_totals,
    ),
    queries.stream_hourly_word_counts: (
        event_time.keep_hourly_counts,
        ["text_lines"],
        event_time.HOURLY_COUNTS,
    ),
    queries.stream_new_words: (
        event_time.keep_first_sightings,
        ["text_lines"],
        event_time.read_first_sightings,
    ),
    queries.stream_daily_top_words: (
        event_time.keep_daily_top_words,
        ["text_lines", "listed_words"],
        event_time.DAILY_TOP_WORDS,
    ),
    queries.stream_watch_word_alerts: (
        event_time.keep_watch_word_alerts,
        ["text_lines", "listed_words"],
        event_time.ALERTS,
    ),
}


class FailAfterCommitStore(Store):
    """Simulates a crash after the store commits a batch but before Spark commits it to the checkpoint."""

    def apply(self, batch_id, change):
        super().apply(batch_id, change)
        raise OSError("stopped")


def run_once(spark, job, table: str, rows: list[tuple], tmp_path: Path) -> Store:
    """Write the rows to a new landing file and run the job on all available input."""
    landing_dir = tmp_path / "landing"
    write_parquet(
        landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, rows
    )
    store = Store(spark, f"{tmp_path}/store")
    job(
        read_table_stream(spark, str(landing_dir), SCHEMAS[table]), store
    ).awaitTermination()
    return store


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_splits_table_into_micro_batches(
    spark, tmp_path, new_scratch_folders, n_files
):
    for file_idx in range(n_files):
        write_parquet(
            tmp_path / f"table/{file_idx}.parquet",
            "number_tokens",
            [(1, 1)] * (60 // n_files),
        )
    stream_df = replay(
        spark, f"{tmp_path}/table", SCHEMAS["number_tokens"], n_batches=3
    )
    batch_sizes = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [20, 20, 20]
    assert bool(new_scratch_folders()) == (n_files == 1)


def test_histogram_drops_empty_frequency_buckets(spark, tmp_path):
    for line, expected in [("a b b", [(1, 1), (2, 1)]), ("a", [(2, 2)])]:
        rows = [(1, 0, "", line, None, START)]
        store = run_once(
            spark, counts.keep_frequency_histogram, "text_lines", rows, tmp_path
        )
        assert_rows_equal(store.read(counts.HISTOGRAM), expected)


def test_late_and_undated_lines_are_quarantined(spark, tmp_path):
    rows = [
        (1, 0, "", "a", START, at(hours=1)),
        (1, 1, "", "b", START, at(hours=2)),
        (1, 2, "", "c", None, START),
    ]
    store = run_once(spark, event_time.keep_hourly_counts, "text_lines", rows, tmp_path)
    assert_rows_equal(
        store.read(event_time.REJECTED_LINES).select("line", "reason"),
        [("b", "late"), ("c", "undated")],
    )


def test_weight_total_recovers_from_int64_overflow(spark, tmp_path):
    rows = [("a", MAX_LONG), ("a", 1), ("a", None), (None, 1)]
    store = run_once(
        spark, counts.keep_weight_totals, "weighted_tokens", rows, tmp_path
    )
    with pytest.raises(Exception, match="beyond 64 bits"):
        counts.read_weight_totals(store).collect()
    store = run_once(
        spark,
        counts.keep_weight_totals,
        "weighted_tokens",
        [("a", -MAX_LONG - 1), (None, 1)],
        tmp_path,
    )
    assert_rows_equal(counts.read_weight_totals(store), [("a", 0, 3)])
    assert_rows_equal(
        store.read(counts.INCOMPLETE_TOKENS), [("a", None), (None, 1), (None, 1)]
    )


def test_cli_streams_daily_top_words_excluding_stop_words(spark, tmp_path):
    for i, line in enumerate(["a a b", "b b The the the the"]):
        write_parquet(
            tmp_path / f"landing/{i}.parquet",
            "text_lines",
            [(1, i, "", line, START, START)],
        )
    word_list = write_parquet(
        tmp_path / "listed.parquet", "listed_words", [("THE", "stop")]
    )
    main(
        [
            "keep-daily-top-words",
            f"{tmp_path}/landing",
            word_list,
            f"{tmp_path}/store",
            "--k=1",
            "--files-per-batch=1",
        ]
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/store").read(event_time.DAILY_TOP_WORDS),
        [(START.date(), 1, "b", 3)],
    )


def test_watch_folder_ingests_only_new_files(spark, tmp_path):
    for files in (
        {"x/1": b"a b", "_z/1": b"c"},
        {"x/2": b"a", "y/1": b"a", "y/.partial": b"a"},
        {"_z/2": b"c"},
    ):
        main(["watch-folder", write_files(tmp_path / "in", files), f"{tmp_path}/store"])
    expected = [("x", "a", 2), ("x", "b", 1), ("y", "a", 1), ("_z", "c", 2)]
    assert_rows_equal(
        Store(spark, f"{tmp_path}/store").read(counts.FOLDER_COUNTS), expected
    )


def test_checkpoint_tracks_manifests_instead_of_individual_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {f"x/raw-{i}": b"a" for i in range(100)})
    counts.watch_folder(
        spark, input_dir, store := Store(spark, f"{tmp_path}/store"), files_per_batch=50
    )
    assert_rows_equal(store.read(counts.FOLDER_COUNTS), [("x", "a", 100)])
    paths_per_batch = [
        log.read_text().count('"path"')
        for log in tmp_path.glob("store/_checkpoint/sources/0/[0-9]*")
    ]
    assert paths_per_batch == [1, 1]


def test_watch_folder_counts_files_exactly_once_after_read_error_and_crash(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in", {"x/1": b"a", "x/cut.gz": CORRUPT_FILES["cut.gz"]}
    )
    with pytest.raises(StreamingQueryException, match="cut.gz"):
        counts.watch_folder(spark, input_dir, Store(spark, f"{tmp_path}/store"))
    write_files(tmp_path / "in", {"x/cut.gz": gzip.compress(b"b"), "x/2": b"a"})
    with pytest.raises(StreamingQueryException, match="stopped"):
        counts.watch_folder(
            spark, input_dir, FailAfterCommitStore(spark, f"{tmp_path}/store")
        )
    counts.watch_folder(spark, input_dir, store := Store(spark, f"{tmp_path}/store"))
    assert_rows_equal(store.read(counts.FOLDER_COUNTS), [("x", "a", 2), ("x", "b", 1)])


def test_watch_folder_rejects_store_without_processed_file_list(spark, tmp_path):
    (tmp_path / "store/_checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="new store"):
        counts.watch_folder(
            spark,
            write_files(tmp_path / "in", {"1": b"a"}),
            Store(spark, f"{tmp_path}/store"),
        )


@pytest.mark.parametrize(
    "name", ["cut.gz", "no-trailer.bz2", "second-block-marker.bz2"]
)
def test_corrupt_archive_fails_stream_without_committing_counts(spark, tmp_path, name):
    input_dir = write_files(tmp_path / "in", {name: CORRUPT_FILES[name]})
    store = Store(spark, f"{tmp_path}/store")
    with pytest.raises(Exception, match=name):
        counts.watch_folder(spark, input_dir, store)
    assert_rows_equal(store.read(counts.FOLDER_COUNTS), [])


def test_deduplication_uses_configured_state_partitions_and_no_python_udfs(
    spark, tmp_path
):
    def job(lines_df, store):
        return counts.keep_distinct_line_counts(lines_df, store, state_partitions=3)

    with recorded_plans(spark) as plans:
        store = run_once(
            spark, job, "text_lines", [(1, 0, "", "a a", None, START)] * 1000, tmp_path
        )
    assert_rows_equal(store.read(counts.DISTINCT_LINE_COUNTS), [("a", 2, 1)])
    assert len(list(tmp_path.glob("store/_checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert plans and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_only_the_earliest_occurrences_of_a_word_are_sorted(spark, tmp_path):
    rows = [
        (2, 0, "", "a b", START, START),
        (1, 7, "", "a", START, START),
        (0, 0, "", "a b", at(days=1), START),
    ]
    with recorded_plans(spark) as plans:
        store = run_once(
            spark, event_time.keep_first_sightings, "text_lines", rows, tmp_path
        )
    assert_rows_equal(
        event_time.read_first_sightings(store).drop("first_written"),
        [("a", 1, 7), ("b", 2, 0)],
    )
    all_tokens_plan, tie_break_plan = (plan for plan in plans if "Generate" in plan)
    assert (
        "Sort" not in all_tokens_plan
        and "LeftSemi" in tie_break_plan.rpartition("SortAggregate")[2]
    )
