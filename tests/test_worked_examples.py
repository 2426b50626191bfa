"""Check report queries against hand-computed results on a small dataset.

Feed x contains ``a a a a b b`` on the first day, and feed y contains ``b c c c c c`` twice on the second.
"""

import math
from datetime import date

import pytest

from lexitally.analytics import queries as analytics
from lexitally.jobs.queries import audit_stored_runs
from lexitally.models.queries import next_word_model
from lexitally.streaming.queries import stream_new_words, stream_watch_word_alerts
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import START, at, write_dataset

FIRST, SECOND = date(2025, 3, 3), date(2025, 3, 4)
TABLES = {
    "text_lines": [(1, 0, "x", "a a a a b b", START, START)]
    + [(2, offset, "y", "b c c c c c", at(days=1), at(days=1)) for offset in (12, 0)],
    "count_lines": [
        (1, i, line) for i, line in enumerate(["b\t2", "oops", "a\t3", "a\t4"])
    ]
    + [(2, 0, "a\t1")],
    "listed_words": [("A", "watch"), ("b", "watch")],
}
EXPECTED = {
    # c accounts for 10 of 12 tokens, versus 0 of 6 on the previous day: 10 * 6 / (12 * 1).
    analytics.trending_words: [(SECOND, "c", 10, 0, 5.0)],
    analytics.vocabulary_growth: [(FIRST, 6, 2, 6, 2), (SECOND, 12, 1, 18, 3)],
    analytics.good_turing_histogram: [
        (4, 2, 2, 8 / 18, None),
        (10, 1, 3, 10 / 18, None),
    ],
    # Feed x has 1/3 of all tokens. The relative frequency of b is 1/3 in x, 1/6 in y and 2/9 overall.
    analytics.feed_keywords: [
        ("x", 1, "a", 4, 0, 8 * math.log(3)),
        ("x", 2, "b", 2, 2, 4 * math.log(1.5) + 4 * math.log(0.75)),
        ("y", 1, "c", 10, 0, 20 * math.log(1.5)),
    ],
    analytics.feed_similarity: [("x", "y", 1, 4 / math.sqrt(20 * 104))],
    # Each regression fits two points exactly: counts 4, 2 (feed x) and 10, 2 (feed y) at ranks 1, 2.
    analytics.rank_frequency_fit: [
        ("x", 2, 1.0, math.log(4), 1.0),
        ("y", 2, math.log2(5), math.log(10), 1.0),
    ],
    # Within a distance of 3 tokens, b co-occurs 5 times with a and 6 times with c, so it is in all 11 pairs.
    analytics.word_cooccurrence: [("a", "b", 5, 2.0), ("b", "c", 6, 2.0)],
    analytics.word_dispersion: [
        ("a", 4, 1, 2 / 3),
        ("b", 4, 2, 1 / 6),
        ("c", 10, 1, 1 / 3),
    ],
    next_word_model: [
        ("a", 1, "a", 3, 0.75),
        ("a", 2, "b", 1, 0.25),
        ("b", 1, "c", 2, 2 / 3),
        ("b", 2, "b", 1, 1 / 3),
        ("c", 1, "c", 8, 1.0),
    ],
    audit_stored_runs: [(1, 4, 1, 1, 1, 9, False), (2, 1, 0, 0, 0, 1, True)],
    stream_new_words: [("a", START, 1, 0), ("b", START, 1, 0), ("c", at(days=1), 2, 0)],
    stream_watch_word_alerts: [
        (at(hours=-hours_before), "a", 4) for hours_before in range(6)
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_results(spark, tmp_path, query):
    rows = query(spark, write_dataset(tmp_path, TABLES)).toArrow().to_pylist()
    assert_rows_equal([row.values() for row in rows], EXPECTED[query])
