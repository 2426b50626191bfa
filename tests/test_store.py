"""Test the table store and the batch jobs that write to it."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lexitally.jobs import file_changes, incremental
from lexitally.sources.store import REWRITE_BYTES, Store, Table
from lexitally.sources.tables import SCHEMAS
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import START, at, make_df
from tests.support.plans import rows_scanned

COUNTS = Table(
    "counts", "word string, cnt bigint", merge={"cnt": F.sum}, drop_zeros=True
)


@pytest.fixture(params=[REWRITE_BYTES, 0], ids=["small", "large"])
def open_store(request, spark, tmp_path):
    """Return a factory that reopens the store to simulate a job restart, treating its tables as small or large."""
    return lambda: Store(spark, f"{tmp_path}/store", rewrite_bytes=request.param)


def add(store: Store, batch_id, *rows) -> bool:
    return store.apply(
        batch_id,
        lambda txn: txn.merge(COUNTS, make_df(store.spark, COUNTS.schema, list(rows))),
    )


def test_batches_are_applied_exactly_once_in_any_order(open_store):
    assert add(open_store(), "2025-03/b", ("a", 1), ("b", 2))
    assert add(open_store(), 1, ("a", 4), ("b", -2), ("c", 1))
    assert not add(open_store(), "2025-03/b", ("a", 1), ("b", 2))
    assert_rows_equal(open_store().read(COUNTS), [("a", 5), ("c", 1)])


def test_failed_batch_preserves_last_committed_state(spark, open_store):
    def fail_before_commit(txn):
        txn.merge(COUNTS, make_df(spark, COUNTS.schema, [("a", 10)]))
        assert_rows_equal(open_store().read(COUNTS), [("a", 1)])
        raise OSError("stopped")

    store = open_store()
    add(store, 1, ("a", 1))
    with pytest.raises(OSError, match="stopped"):
        store.apply(2, fail_before_commit)
    assert_rows_equal(store.read(COUNTS), [("a", 1)])
    assert add(open_store(), 2, ("a", 10))
    assert_rows_equal(open_store().read(COUNTS), [("a", 11)])


def test_outdated_folders_are_cleaned_up(open_store, tmp_path):
    store = open_store()
    for batch_id in range(7):
        add(store, batch_id, ("a", 1))
    assert_rows_equal(store.read(COUNTS), [("a", 7)])
    assert len(list(tmp_path.glob("store/counts-*"))) <= 4


def test_small_batch_does_not_rewrite_a_large_table(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store", rewrite_bytes=0)
    add(store, 1, *((f"w{i}", 1) for i in range(2000)))
    initial_files = set(store.read(COUNTS).inputFiles())
    add(store, 2, ("w1", 1))
    add(store, 3, ("w2", -1))
    assert initial_files < set(store.read(COUNTS).inputFiles())
    assert_rows_equal(
        store.read(COUNTS).filter("word IN ('w0', 'w1', 'w2')"), [("w0", 1), ("w1", 2)]
    )


def test_concurrent_writer_is_rejected(open_store):
    first_writer = open_store()
    second_writer = open_store()
    add(first_writer, 1, ("a", 1))
    with pytest.raises(RuntimeError, match="another writer"):
        add(second_writer, 2, ("a", 1))


def test_merge_line_batch_upserts_word_totals(spark, open_store):
    for batch_id, line in [(1, "a A b"), (2, "a c"), (2, "a c")]:
        lines = make_df(
            spark, "line string, received_at timestamp", [(line, at(days=batch_id))]
        )
        incremental.merge_line_batch(open_store(), batch_id, lines)
    totals = open_store().read(incremental.WORD_TOTALS).toArrow().to_pylist()
    first_ts, second_ts = at(days=1), at(days=2)
    expected = [
        ("a", 3, first_ts, second_ts),
        ("b", 1, first_ts, first_ts),
        ("c", 1, second_ts, second_ts),
    ]
    assert_rows_equal([row.values() for row in totals], expected)


def test_late_arriving_change_does_not_overwrite_newer_change(spark, open_store):
    inserts = [
        (1, "x", at(hours=1), 1, False, "a a b"),
        (2, "y", at(hours=1), 1, False, "a c"),
    ]
    update_and_delete = [
        (3, "x", at(hours=5), 2, False, "a d"),
        (4, "y", at(hours=5), 2, True, "ignored"),
    ]
    late_changes = [
        (5, "x", at(hours=2), 3, False, "stale"),
        (6, "y", at(hours=2), 3, False, "stale"),
    ]
    for change_log, expected in [
        (inserts, [("a", 3, 2), ("b", 1, 1), ("c", 1, 1)]),
        (inserts + update_and_delete + late_changes, [("a", 1, 1), ("d", 1, 1)]),
    ]:
        file_changes.apply_change_log(
            open_store(), make_df(spark, SCHEMAS["file_changes"], change_log)
        )
        assert_rows_equal(open_store().read(file_changes.FILE_WORD_COUNTS), expected)


def test_backfill_is_idempotent_and_updates_only_affected_partitions(spark, open_store):
    rows = [
        (1, 0, None, "a b", START, START),
        (1, 1, None, "a", at(days=1), at(days=1)),
        (1, 2, None, "a c", START, at(days=2)),
        (1, 3, None, "undated", None, START),
    ]
    lines = make_df(spark, SCHEMAS["text_lines"], rows)
    incremental.load_daily_counts(open_store(), 1, lines)
    unaffected_files = incremental.read_daily_counts(
        open_store(), ["2025-03-04"]
    ).inputFiles()
    for _ in range(2):
        incremental.backfill_late_lines(open_store(), 1, lines)

    day1, day2 = date(2025, 3, 3), date(2025, 3, 4)
    expected = [
        (day1, "a", 2, 1),
        (day1, "b", 1, 0),
        (day1, "c", 1, 1),
        (day2, "a", 1, 0),
    ]
    assert_rows_equal(incremental.read_daily_counts(open_store()), expected)
    assert (
        incremental.read_daily_counts(open_store(), ["2025-03-04"]).inputFiles()
        == unaffected_files
    )
    assert_rows_equal(
        open_store().read(incremental.UNDATED_LINES).select("line"), [("undated",)]
    )


def test_batches_accumulate_and_daily_partition_can_be_overwritten(spark, open_store):
    def make_batch(line: str, day: int, days_late: int = 0):
        return make_df(
            spark,
            SCHEMAS["text_lines"],
            [(1, 0, None, line, at(days=day), at(days=day + days_late))],
        )

    day1, day2 = date(2025, 3, 3), date(2025, 3, 4)
    for day in (0, 1):
        incremental.load_daily_counts(open_store(), day, make_batch("a", day))
    for batch_id, line in enumerate(["a a", "a"]):
        incremental.backfill_late_lines(
            open_store(), batch_id, make_batch(line, 0, days_late=2)
        )
    assert_rows_equal(
        incremental.read_daily_counts(open_store()),
        [(day1, "a", 4, 3), (day2, "a", 1, 0)],
    )
    incremental.replace_days(
        open_store(), make_batch("b", 0).union(make_batch("ignored", 1)), ["2025-03-03"]
    )
    assert_rows_equal(
        incremental.read_daily_counts(open_store()),
        [(day1, "b", 1, 0), (day2, "a", 1, 0)],
    )


def test_incremental_merge_counts_only_new_rows(spark, open_store):
    def make_source_df(*days: int):
        return make_df(
            spark,
            "line string, received_at timestamp",
            [("a", at(days=day)) for day in days],
        )

    for days in ([0, 1, 9], [0, 1, 9, 12], [0, 1, 9, 12]):
        incremental.merge_new_lines(open_store(), make_source_df(*days), n_batches=3)
        assert_rows_equal(
            open_store().read(incremental.WORD_TOTALS).select("cnt"), [(len(days),)]
        )
    with pytest.raises(ValueError, match="before the last merge"):
        incremental.merge_new_lines(open_store(), make_source_df(0, 1, 5, 9, 12))


def test_single_file_lookup_avoids_full_table_scan(spark, tmp_path):
    def check_point_lookup(txn):
        result = txn.look_up(
            file_changes.FILE_TEXTS, make_df(spark, "file_path string", [("file 7",)])
        )
        assert_rows_equal(result, [("file 7", "text 7", 1)])
        assert 0 < rows_scanned(result, "body") <= len(change_log) / 10

    store = Store(spark, f"{tmp_path}/store")
    change_log = [
        (i, f"file {i}", START, 1, False, f"text {i}") for i in range(100_000)
    ]
    file_changes.apply_change_log(
        store, make_df(spark, SCHEMAS["file_changes"], change_log)
    )
    store.apply(None, check_point_lookup)


def test_lists_outdated_folders_from_previous_processes(spark, tmp_path):
    written_folders = []
    for batch_id in range(4):
        add(Store(spark, f"{tmp_path}/store"), batch_id, ("a", 1))
        written_folders += set(map(str, tmp_path.glob("store/counts-*"))) - set(
            written_folders
        )
    assert Store(spark, f"{tmp_path}/store").outdated_folders() == sorted(
        written_folders[:2]
    )
