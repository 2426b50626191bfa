"""Test report code paths that small datasets do not normally trigger, and reports with no SQL equivalent."""

from collections import Counter

import pytest
import regex

from lexitally.analytics import phrases, queries, spelling, timeline, vocabulary
from lexitally.catalog import equivalent_sql
from lexitally.jobs.queries import compare_stored_runs
from lexitally.operators import sieve, similarity
from tests.support.comparison import assert_matches_sql, assert_rows_equal
from tests.support.datasets import at, make_lines_df, read_rows, make_df
from tests.support.plans import recorded_plans, rows_shuffled

TIMESTAMPED_LINES_SCHEMA = "feed string, line string, written_at timestamp"


@pytest.mark.parametrize(
    "query",
    [
        compare_stored_runs,
        queries.top_words_per_feed,
        queries.feed_keywords,
        queries.file_keywords,
        queries.word_cooccurrence,
        queries.word_rank_coverage,
        queries.frequent_phrases,
        queries.inverted_index,
    ],
)
def test_salted_joins_and_split_groups_preserve_results(
    spark, as_if_large, awkward_dataset, query
):
    assert_matches_sql(
        query(spark, awkward_dataset), equivalent_sql(query), awkward_dataset
    )


def test_feed_similarity_matches_sql_with_multiple_blocks(
    spark, awkward_dataset, monkeypatch
):
    monkeypatch.setattr(similarity, "_OWNERS_PER_TILE", 2)
    monkeypatch.setattr(similarity, "_CELLS_PER_BLOCK", 100)
    query = queries.feed_similarity
    assert_matches_sql(
        query(spark, awkward_dataset), equivalent_sql(query), awkward_dataset
    )


def test_words_are_not_reshuffled_per_grouping_set(spark):
    rows = [
        (f"f{i % 2}", " ".join(f"w{i}x{pos}" for pos in range(100)), at(days=i % 3))
        for i in range(50)
    ]
    with recorded_plans(spark) as plans:
        report = timeline.vocabulary_by_feed_and_day(
            make_df(spark, TIMESTAMPED_LINES_SCHEMA, rows)
        ).collect()
    assert ("all", None, None, 5000, 5000) in report
    assert 2 * 5000 <= sum(rows_shuffled(plans)) < 2 * 5000 + 500


def test_null_feed_and_day_groups_are_distinct_from_subtotals(spark, as_if_large):
    day = at().date()
    rows = [
        ("f", "a B", at()),
        ("f", "a B", at()),
        ("f", "b c", None),
        (None, "a d", at()),
        (None, "a", None),
    ]
    rows += [
        ("F", "a", at()),
        ("wordless", None, at(days=1)),
        ("wordless", "", None),
        ("f", "...", at(days=2)),
    ]
    expected = [
        ("feed_day", "f", day, 4, 2),
        ("feed_day", "f", None, 2, 2),
        ("feed_day", "F", day, 1, 1),
        ("feed_day", None, day, 2, 2),
        ("feed_day", None, None, 1, 1),
        ("feed", "f", None, 6, 3),
        ("feed", "F", None, 1, 1),
        ("feed", None, None, 3, 2),
        ("day", None, day, 7, 3),
        ("day", None, None, 3, 3),
        ("all", None, None, 10, 4),
    ]
    assert_rows_equal(
        timeline.vocabulary_by_feed_and_day(
            make_df(spark, TIMESTAMPED_LINES_SCHEMA, rows)
        ),
        expected,
    )
    assert_rows_equal(
        timeline.vocabulary_by_feed_and_day(
            make_df(spark, TIMESTAMPED_LINES_SCHEMA, rows[-3:])
        ),
        [],
    )


def test_frequent_phrases_count_once_per_row_and_exclude_subphrases(spark):
    lines = make_lines_df(
        spark, "a b c d, x", "y A B C D", "p q p q p q", "c d z", None
    )
    assert_rows_equal(
        phrases.frequent_phrases(lines, min_support=2, max_words=5), [("a b c d", 4, 2)]
    )


def test_words_outside_frequent_bigrams_are_shuffled_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    unique_lines = [
        " ".join(f"w{line_no}x{pos}" for pos in range(100)) for line_no in range(50)
    ]
    with recorded_plans(spark) as plans:
        result = phrases.frequent_phrases(
            make_lines_df(spark, *unique_lines, *["a b c d"] * 5)
        )
    assert_rows_equal(result, [("a b c d", 4, 5)])
    assert 5000 < sum(rows_shuffled(plans)) < 6000


def test_frequent_phrases_match_sql_when_prefilter_exceeds_capacity(
    spark, awkward_dataset, monkeypatch
):
    monkeypatch.setattr(sieve, "_MAX_ROWS", 1)
    query = queries.frequent_phrases
    assert_matches_sql(
        query(spark, awkward_dataset), equivalent_sql(query), awkward_dataset
    )


def test_spelling_suggests_most_frequent_known_word_for_each_edit_type(spark):
    long_word = "ab" * 200
    lines = make_lines_df(
        spark,
        f"cat cut act a {long_word} " * 2,
        "cut",
        f"CAAT ct cot cta tac b c4t {long_word[1:]}",
    )
    expected = [
        ("caat", 1, 1, "cat", 2),
        ("ct", 1, 3, "cut", 3),
        ("cot", 1, 2, "cut", 3),
        ("cta", 1, 1, "cat", 2),
        ("tac", 1, 0, None, None),
        ("b", 1, 1, "a", 2),
        (long_word[1:], 1, 1, long_word, 2),
    ]
    assert_rows_equal(spelling.spelling_suggestions(lines, min_known=2), expected)


def test_unicode_words_are_not_split(spark, sample_data):
    documents = [
        (row["lang"], row["text"])
        for row in read_rows(sample_data / "sf0.001", "documents")
    ]
    documents += [
        ("el", "ΟΔΟΣ.ΟΔΟΣ Σ ΣΑΣ'Α"),
        ("tr", "İSTANBUL IŞIK ǅ ẞ"),
        (
            None,
            "Café Cafe\N{COMBINING ACUTE ACCENT} 日本語 ４２ x² a_b \N{DESERET CAPITAL LETTER LONG I}😀z",
        ),
        (None, None),
    ]
    counts = Counter(
        (lang, word.lower())
        for lang, text in documents
        for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text or "")
    )
    result = vocabulary.unicode_word_count(
        make_df(spark, "lang string, text string", documents)
    )
    assert result.dtypes == [("lang", "string"), ("word", "string"), ("cnt", "bigint")]
    assert_rows_equal(result, [(*key, cnt) for key, cnt in counts.items()])
