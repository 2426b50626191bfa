import struct
from collections import Counter

import pytest

from lexitally.cli import main
from lexitally.jobs import counting, feed_histograms
from lexitally.operators.aggregates import merge_partial_counts
from lexitally.operators.queries import random_weight
from tests.support import plain
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import (
    START,
    read_rows,
    read_output_text,
    write_files,
    write_parquet,
)
from tests.support.plans import recorded_plans

CORPUS = {"a": b"The cat, the dog.\n\n", "b": b" Dog 7 the\n...\n"}
EXPECTED = {
    counting.word_count: [("", 3), ("7", 1), ("cat", 1), ("dog", 2), ("the", 3)],
    counting.upper_word_count: [("", 3), ("7", 1), ("CAT", 1), ("DOG", 2), ("THE", 3)],
    counting.word_frequency_histogram: [(1, 2), (2, 1), (3, 2)],
    counting.staged_word_histogram: [(1, 2), (2, 1), (3, 2)],
    counting.cumulative_word_count: [
        ("", 3),
        ("7", 4),
        ("CAT", 5),
        ("DOG", 7),
        ("THE", 10),
    ],
    # 7 occurs twice: as a word, and as the running total of DOG.
    counting.cumulative_number_histogram: [(3, 1), (4, 2), (5, 3), (7, 5), (10, 6)],
}
ERROR_IF_EXISTS_JOBS = [
    counting.word_count,
    counting.weighted_word_sum,
    counting.shard_partial_counts,
]
OVERWRITE_JOBS = [
    job
    for job in (*EXPECTED, counting.folder_cumulative_counts)
    if job not in ERROR_IF_EXISTS_JOBS
]


@pytest.fixture
def corpus(tmp_path) -> str:
    return write_files(tmp_path / "data/in", CORPUS)


def to_kv_text(pairs) -> str:
    return "".join(f"{key}\t{value}\n" for key, value in pairs)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_writes_sorted_text_and_cleans_up(
    spark, corpus, tmp_path, as_if_large, new_scratch_folders, job
):
    if job in OVERWRITE_JOBS:
        write_files(tmp_path / "out", {"part-stale": b"stale\t1\n"})
    assert_rows_equal(job(spark, corpus, f"{tmp_path}/out"), EXPECTED[job])
    assert read_output_text(tmp_path / "out") == to_kv_text(EXPECTED[job])
    assert not new_scratch_folders()


@pytest.mark.parametrize("job", ERROR_IF_EXISTS_JOBS)
def test_job_raises_if_output_exists(spark, corpus, tmp_path, job):
    with pytest.raises(FileExistsError):
        job(spark, corpus, write_files(tmp_path / "out", {"kept": b"kept"}))
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["kept"]


@pytest.mark.parametrize("job", OVERWRITE_JOBS)
def test_job_raises_if_output_path_contains_input(spark, corpus, tmp_path, job):
    with pytest.raises(ValueError, match="holds the input"):
        job(spark, corpus, f"{tmp_path}/data")
    assert (tmp_path / "data/in/a").read_bytes() == CORPUS["a"]


@pytest.mark.parametrize(
    "job", [counting.staged_word_histogram, counting.cumulative_number_histogram]
)
def test_staged_text_is_removed_after_a_failure(
    spark, corpus, tmp_path, monkeypatch, new_scratch_folders, job
):
    def fail_in_second_stage(*_args, **_kwargs):
        assert any((folder / "_SUCCESS").exists() for folder in new_scratch_folders())
        raise OSError("disk full")

    monkeypatch.setattr(counting, "write_sorted_pairs", fail_in_second_stage)
    with pytest.raises(OSError, match="disk full"):
        job(spark, corpus, f"{tmp_path}/out")
    assert not new_scratch_folders()


def test_writing_running_totals_reuses_range_partitioning(spark, tmp_path):
    source = write_parquet(
        tmp_path / "lines.parquet", "text_lines", [(1, 0, "", "a b b", START, START)]
    )
    with recorded_plans(spark) as plans:
        counting.cumulative_word_count(spark, source, f"{tmp_path}/out")
    # The first plan shuffles the words to count and range-partition them. Below the broadcast,
    # only the per-range totals are shuffled.
    assert [
        plan.partition("BroadcastExchange")[0].count("Exchange") for plan in plans
    ] == [2, 1]


def test_histogram_is_in_numeric_order(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": b"a " * 10 + b"b b"})
    counting.word_frequency_histogram(spark, source, f"{tmp_path}/out")
    assert read_output_text(tmp_path / "out") == "2\t1\n10\t1\n"


def test_per_file_totals_are_not_merged_in_text_output(spark, corpus, tmp_path):
    counting.folder_cumulative_counts(spark, corpus, f"{tmp_path}/out")
    expected = [
        ("", 1),
        ("", 2),
        ("7", 2),
        ("CAT", 3),
        ("DOG", 3),
        ("DOG", 4),
        ("THE", 4),
        ("THE", 6),
    ]
    assert read_output_text(tmp_path / "out") == to_kv_text(expected)


def test_merged_partial_counts_match_totals(spark, corpus, tmp_path):
    partials_df = counting.shard_partial_counts(spark, corpus, f"{tmp_path}/out")
    totals_df = merge_partial_counts(partials_df, shard="file_uri", count="cnt").drop(
        "n_shards"
    )
    assert_rows_equal(totals_df, EXPECTED[counting.upper_word_count])


@pytest.mark.parametrize(("n_files", "seed"), [(1, 895), (7, 895), (1, 1)])
def test_random_weight_is_generated_per_occurrence(spark, tmp_path, n_files, seed):
    lines = ["The same, line"] * 5000 + ["rare the " * 2, "the " * 70_000]
    files = {str(i): "\n".join(lines[i::n_files]).encode() for i in range(n_files)}
    counts = Counter(
        sorted(token.lower() for line in lines for token in plain.tokens(line))
    )
    expected = [
        (
            word,
            cnt,
            sum(
                plain.random_weight(seed, word.encode(), struct.pack("<q", k + 1))
                for k in range(cnt)
            ),
        )
        for word, cnt in counts.items()
    ]
    sums_df = counting.weighted_word_sum(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out", seed=seed
    )
    assert_rows_equal(sums_df, expected)
    assert read_output_text(tmp_path / "out") == to_kv_text(
        (word, total) for word, _, total in expected
    )


def test_token_weight_is_determined_by_position(spark, awkward_dataset):
    occurrences = [
        (row["file_id"], row["byte_offset"], pos, token)
        for row in read_rows(awkward_dataset, "text_lines")
        for pos, token in enumerate(plain.tokens(row["line"]))
    ]
    expected = [
        (*row, plain.random_weight(895, *map(struct.pack, ["<q", "<q", "<i"], row)))
        for row in occurrences
    ]
    assert_rows_equal(random_weight(spark, awkward_dataset), expected)


def test_cli_runs_job_with_options(spark, corpus, tmp_path):
    main(["word-count", corpus, f"{tmp_path}/out", "--no-keep-empty"])
    assert read_output_text(tmp_path / "out") == to_kv_text(
        EXPECTED[counting.word_count][1:]
    )


def test_cli_runs_dataset_query(spark, awkward_dataset, tmp_path):
    main(["query", "swap_key_value", awkward_dataset, f"{tmp_path}/out"])
    expected = [
        (row["n"], row["word"]) for row in read_rows(awkward_dataset, "shard_counts")
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), expected)


class TestResumingFeedHistograms:
    HISTOGRAMS = [("x", 1, 1), ("x", 2, 1), (None, 1, 1)]

    @pytest.fixture
    def source(self, tmp_path) -> str:
        rows = [(1, 0, "x", "a A b", START, START), (1, 9, None, "a", START, START)]
        return write_parquet(tmp_path / "lines.parquet", "text_lines", rows)

    @staticmethod
    def finish(spark, source, tmp_path):
        return feed_histograms.feed_histograms(
            spark, source, f"{tmp_path}/staging", f"{tmp_path}/out"
        )

    def test_complete_stage_is_reused_and_then_removed(
        self, spark, source, tmp_path, monkeypatch
    ):
        write_files(tmp_path / "staging", {"unrelated": b""})
        feed_histograms.stage_feed_counts(spark, source, f"{tmp_path}/staging")
        monkeypatch.setattr(
            feed_histograms,
            "count_tokens",
            lambda df, _: df.selectExpr("raise_error('reread')"),
        )
        assert_rows_equal(self.finish(spark, source, tmp_path), self.HISTOGRAMS)
        assert [path.name for path in (tmp_path / "staging").iterdir()] == ["unrelated"]

    def test_incomplete_stage_is_recomputed(self, spark, source, tmp_path):
        # Simulate partial output from a process that crashed mid-write.
        write_files(tmp_path / "staging", {"feed-counts-0/part-0.parquet": b"PAR1"})
        assert_rows_equal(self.finish(spark, source, tmp_path), self.HISTOGRAMS)

    def test_stage_is_recomputed_when_input_changes(self, spark, source, tmp_path):
        feed_histograms.stage_feed_counts(spark, source, f"{tmp_path}/staging")
        write_parquet(
            tmp_path / "lines.parquet",
            "text_lines",
            [(1, 0, "y", "c c c", START, START)],
        )
        assert_rows_equal(self.finish(spark, source, tmp_path), [("y", 3, 1)])
