import pyarrow.parquet
import pytest

from lexitally.jobs import audits, counting, stored_runs
from lexitally.jobs.sorting import sort_table
from lexitally.sources.kv_text import read_kv_text, read_rejects
from lexitally.sources.tables import SCHEMAS
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import (
    MAX_LONG,
    make_df,
    read_output_text,
    write_files,
    write_parquet,
)
from tests.support.plans import recorded_plans

VALID_ROWS = [
    (1, 0, "\t10"),
    (1, 1, "7\t2"),
    (1, 2, "b\t002"),
    (2, 0, "B\t10"),
    (2, 1, "É\t0"),
]
INVALID_ROWS = [
    (2, 2, None, "null_line"),
    (2, 3, "solo", "no_tab"),
    (2, 4, "a\t-1", "count_not_digits"),
    (3, 0, f"a\t{MAX_LONG + 1}", "count_beyond_64_bits"),
]
JOBS = [
    stored_runs.histogram_from_stored_counts,
    stored_runs.merge_stored_runs,
    stored_runs.sort_by_count,
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_parquet(
        tmp_path / "data/runs.parquet",
        "count_lines",
        VALID_ROWS + [row[:3] for row in INVALID_ROWS],
    )


def test_histogram_is_partitioned_by_run(spark, source, tmp_path):
    stored_runs.histogram_from_stored_counts(spark, source, f"{tmp_path}/out")
    output_by_run = {
        run_dir.name: "".join(
            part.read_text() for part in sorted(run_dir.glob("part-*"))
        )
        for run_dir in tmp_path.glob("out/run_*")
    }
    assert output_by_run == {"run_id=1": "2\t2\n10\t1\n", "run_id=2": "0\t1\n10\t1\n"}
    histogram = read_kv_text(
        spark, f"{tmp_path}/out", "freq bigint, n_words bigint, run_id bigint"
    )
    assert_rows_equal(histogram, [(2, 2, 1), (10, 1, 1), (0, 1, 2), (10, 1, 2)])
    assert_rows_equal(read_rejects(spark, f"{tmp_path}/out"), INVALID_ROWS)


def test_rerunning_merge_overwrites_output_and_rejects(spark, source, tmp_path):
    for _ in range(2):
        stored_runs.merge_stored_runs(spark, source, f"{tmp_path}/out")
    assert read_output_text(tmp_path / "out") == "\t10\n7\t2\nb\t12\nÉ\t0\n"
    assert_rows_equal(read_rejects(spark, f"{tmp_path}/out"), INVALID_ROWS)


def test_counts_sort_numerically_across_files(spark, source, tmp_path):
    with recorded_plans(spark) as plans:
        stored_runs.sort_by_count(spark, source, f"{tmp_path}/out", files=3)
    assert ["Exchange" in plan.partition("InMemoryTableScan")[0] for plan in plans] == [
        False
    ] * 3
    assert len(list(tmp_path.glob("out/part-*"))) == 3
    assert read_output_text(tmp_path / "out") == "0\tÉ\n2\t7\n2\tb\n10\t\n10\tB\n"


def test_word_with_line_break_is_returned_but_excluded_from_text_output(
    spark, tmp_path
):
    source = write_parquet(
        tmp_path / "runs.parquet", "count_lines", [(1, 0, "a\nb\t1"), (1, 1, "c\t2")]
    )
    assert_rows_equal(
        stored_runs.merge_stored_runs(spark, source, f"{tmp_path}/out"),
        [("a\nb", 1, 1), ("c", 2, 1)],
    )
    assert read_output_text(tmp_path / "out") == "c\t2\n"
    assert_rows_equal(
        read_rejects(spark, f"{tmp_path}/out"),
        [(1, 0, "a\nb\t1", "line_break_in_word")],
    )


@pytest.mark.parametrize("job", JOBS)
def test_rejects_output_path_containing_input(spark, source, tmp_path, job):
    with pytest.raises(ValueError, match="holds the input"):
        job(spark, source, f"{tmp_path}/data")
    assert [path.name for path in tmp_path.rglob("*")] == ["data", "runs.parquet"]


@pytest.mark.parametrize("report", [stored_runs.compare_runs, audits.audit_stored_runs])
def test_raises_when_total_overflows_bigint(spark, report):
    count_lines = make_df(
        spark,
        SCHEMAS["count_lines"],
        [(1, 0, "a\t1"), (2, 0, f"a\t{MAX_LONG}"), (2, 1, "A\t1")],
    )
    with pytest.raises(Exception, match="beyond 64 bits"):
        report(count_lines).collect()


def test_sort_splits_skewed_key_across_files(spark, tmp_path):
    rows = [("hot", 1) if i % 3 else (f"{i % 97}x", i) for i in range(3000)]
    skewed_df = make_df(spark, "word string, n int", rows).repartition(8)
    numbered = sort_table(skewed_df, ["word", "n"], f"{tmp_path}/out", files=6)
    rows_per_file = [
        pyarrow.parquet.read_table(part).to_pylist()
        for part in sorted(tmp_path.glob("out/part-*"))
    ]
    assert [
        tuple(row.values()) for file_rows in rows_per_file for row in file_rows
    ] == sorted(rows)
    assert max(map(len, rows_per_file)) < len(rows) / 3
    assert_rows_equal(
        numbered,
        [(row_number, *row) for row_number, row in enumerate(sorted(rows), start=1)],
    )


def test_histograms_stay_sorted_when_the_sort_spills(spark, tmp_path):
    rows = [(run_id, i, f"w\t{i}") for run_id in (0, 1) for i in range(10_000)]
    source = write_parquet(tmp_path / "runs.parquet", "count_lines", rows)
    spark_conf = spark._jsc.sc().env().conf()
    spark_conf.set("spark.shuffle.spill.numElementsForceSpillThreshold", "500")
    try:
        stored_runs.histogram_from_stored_counts(spark, source, f"{tmp_path}/out")
    finally:
        spark_conf.remove("spark.shuffle.spill.numElementsForceSpillThreshold")
    for run_id in (0, 1):
        output_text = "".join(
            part.read_text()
            for part in sorted(tmp_path.glob(f"out/run_id={run_id}/part-*"))
        )
        assert output_text.split()[::2] == list(map(str, range(10_000)))


def test_stored_run_jobs_read_counting_job_output(spark, tmp_path):
    counting.word_count(
        spark, write_files(tmp_path / "one", {"a": b"a a b"}), f"{tmp_path}/runs/lower"
    )
    counting.upper_word_count(
        spark, write_files(tmp_path / "two", {"a": b"b c"}), f"{tmp_path}/runs/upper"
    )
    merged = stored_runs.merge_stored_runs(
        spark, f"{tmp_path}/runs/*", f"{tmp_path}/merged"
    )
    assert_rows_equal(merged, [("a", 2, 1), ("b", 2, 2), ("c", 1, 1)])
    histogram = stored_runs.histogram_from_stored_counts(
        spark, f"{tmp_path}/merged", f"{tmp_path}/out"
    )
    assert_rows_equal(histogram, [("merged", 1, 1), ("merged", 2, 2)])


def test_count_merge_histogram_end_to_end(spark, tmp_path):
    source = write_files(tmp_path / "new", {"text": b"a B b"})
    runs_dir = write_files(
        tmp_path / "runs",
        {"x/part-0": b"A\t9\r\nbroken\n", "x/_SUCCESS": b"", "y/part-0": b"c\t2"},
    )
    for _ in range(2):
        stored_runs.count_merge_histogram(
            spark, source, runs_dir, f"{tmp_path}/merged", f"{tmp_path}/histogram"
        )
    assert read_output_text(tmp_path / "merged") == "a\t10\nb\t2\nc\t2\n"
    assert read_output_text(tmp_path / "histogram") == "2\t2\n10\t1\n"
    assert_rows_equal(
        read_rejects(spark, f"{tmp_path}/merged"),
        [("runs/x", "x/part-0", 5, "broken", "no_tab")],
    )
    with pytest.raises(ValueError, match="holds the input"):
        stored_runs.count_merge_histogram(
            spark, source, runs_dir, f"{tmp_path}/merged", f"{runs_dir}/x"
        )
