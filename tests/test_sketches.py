"""Test approximate query results against exact counts computed in pure Python."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lexitally.analytics import queries, sketches
from lexitally.sources.tables import load_table
from tests.support import plain
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import read_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dataset) -> str:
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_dataset


@pytest.fixture(scope="module")
def by_feed(data_dir) -> dict[str | None, Counter]:
    return plain.word_counts_by(read_rows(data_dir, "text_lines"), "feed")


@pytest.fixture(scope="module")
def overall(by_feed) -> Counter:
    return sum(by_feed.values(), Counter())


def test_approx_vocabulary_size(spark, data_dir, by_feed, overall):
    exact_counts = {(False, feed): counts for feed, counts in by_feed.items()} | {
        (True, None): overall
    }
    rows = queries.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter((row.is_total, row.feed) for row in rows) == Counter(
        exact_counts.keys()
    )
    for is_total, feed, n_tokens, est_words in rows:
        assert n_tokens == exact_counts[is_total, feed].total()
        assert est_words == pytest.approx(
            len(exact_counts[is_total, feed]), rel=0.03, abs=2
        )


def test_approx_vocabulary_overlap(spark, data_dir, by_feed):
    rows = queries.approx_vocabulary_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(set(by_feed) - {None}), 2)
    )
    for feed_a, feed_b, est_shared, est_union in rows:
        vocab_a = by_feed[feed_a].keys()
        vocab_b = by_feed[feed_b].keys()
        tolerance = max(2, 0.03 * len(vocab_a | vocab_b))
        assert (est_shared, est_union) == pytest.approx(
            (len(vocab_a & vocab_b), len(vocab_a | vocab_b)), abs=tolerance
        )
        assert 0 <= est_shared <= est_union


def test_approx_heavy_hitters(spark, data_dir, overall):
    n_tokens = overall.total()
    rows = queries.approx_heavy_words(spark, data_dir).collect()
    assert {row.word for row in rows} >= {
        word for word, cnt in overall.items() if cnt * 1000 >= n_tokens
    }
    for word, est_cnt, reported_tokens in rows:
        assert reported_tokens == n_tokens
        assert (
            n_tokens / 2000
            <= overall[word]
            <= est_cnt
            <= overall[word] + n_tokens / 2000
        )


@pytest.mark.parametrize("is_heavy", ["id < 300", "id >= 299700", "id % 1000 = 0"])
def test_finds_heavy_hitter_at_threshold_in_high_cardinality_input(spark, is_heavy):
    lines = spark.range(0, 300_000, numPartitions=3).selectExpr(
        f"if({is_heavy}, 'heavy', string(id)) AS line"
    )
    assert_rows_equal(sketches.find_heavy_hitters(lines).select("word"), [("heavy",)])


def test_approx_listed_word_counts(spark, data_dir, overall):
    listed_words = {row["word"] for row in read_rows(data_dir, "listed_words")} - {None}
    rows = queries.approx_listed_word_counts(spark, data_dir).collect()
    assert sorted(row.word for row in rows) == sorted(
        {entry.encode().lower().decode() for entry in listed_words}
    )
    for word, est_cnt in rows:
        assert 0 <= est_cnt - overall[word] <= math.ceil(overall.total() / 10_000)


def test_approx_frequency_quantiles(spark, data_dir, by_feed):
    rows = queries.approx_frequency_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (feed, pct) for feed in by_feed for pct in (50, 75, 90, 95, 99)
    )
    for feed, pct, est_freq in rows:
        counts = list(by_feed[feed].values())
        assert est_freq in counts
        assert 100 * sum(cnt < est_freq for cnt in counts) / len(counts) <= pct + 0.5
        assert 100 * sum(cnt <= est_freq for cnt in counts) / len(counts) >= pct - 0.5


def test_sampled_counts_of_frequent_words_are_within_error_bounds(
    spark, data_dir, overall
):
    line_counts_by_word = defaultdict(Counter)
    for row in read_rows(data_dir, "text_lines"):
        for word in plain.words(row["line"]):
            line_counts_by_word[word][row["file_id"], row["byte_offset"]] += 1
    rows = queries.sampled_word_count(spark, data_dir).collect()
    assert all(
        est_cnt == 10 * sample_cnt and 0 < sample_cnt <= overall[word]
        for word, sample_cnt, est_cnt in rows
    )
    estimates = {row.word: row.est_cnt for row in rows}
    for word, counts_by_line in line_counts_by_word.items():
        if len(counts_by_line) >= 100:
            standard_error = 3 * math.hypot(*counts_by_line.values())
            assert abs(estimates.get(word, 0) - overall[word]) <= 5 * standard_error


def test_sampling_is_independent_of_row_order(spark, awkward_dataset):
    lines = load_table(spark, awkward_dataset, "text_lines")
    reordered = lines.repartition(5).sortWithinPartitions(F.desc("line"))
    assert_rows_equal(
        sketches.sampled_word_count(reordered),
        sketches.sampled_word_count(lines).collect(),
    )
