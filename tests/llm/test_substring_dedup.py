import random
from collections import Counter

import pyarrow as pa
import pytest

from lexitally.llm import substring_dedup
from lexitally.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df
from tests.support.plans import executed_plan


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for _, words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for (doc_id, words), ngrams in zip(tokenized, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def test_each_level_doubles_the_window():
    assert window_lengths(35, 9) == [9, 18, 35]
    assert window_lengths(8, 1) == [1, 2, 4, 8]
    assert window_lengths(5, 9) == [5]


@pytest.mark.parametrize(("window", "first_window"), [(35, 9), (7, 2), (3, 9)])
def test_removed_words_match_brute_force(spark, window, first_window):
    rng = random.Random(window)
    shared = generate_prose(rng, 60).split()
    other = generate_prose(rng, 60).split()
    texts = [
        f"{generate_prose(rng, rng.randrange(40))} {' '.join(shared)}\n{generate_prose(rng, 5)}"
        for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(20)]
    # Both halves of this passage are duplicated, but each match is one word shorter than the window.
    texts += [
        " ".join(other[:window]),
        "\t".join(other[: window - 1]),
        "  ".join(other[1:window]),
    ]
    texts += [
        " ".join(shared).upper(),
        "ho " * window,
        "ha " * (window + 1),
        generate_prose(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        *[(7, generate_prose(rng, 50))] * 2,
        (None, " ".join(shared)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "shard")
    cleaned_rows = remove_repeated_passages(
        docs_df, window, first_window=first_window, shard_bytes=15_000
    ).collect()
    assert_rows_equal(
        [(*row[:3], row.text.encode().split()) for row in cleaned_rows],
        brute_force_substring_dedup(rows, window),
    )


def test_preserves_whitespace_and_shuffles_text_once(spark):
    cleaned_df = remove_repeated_passages(
        make_docs_df(spark, ["x\ta b c d\n\ny", "a  b c d", "a b c"]), 4, first_window=1
    )
    assert_rows_equal(
        cleaned_df,
        [
            (0, 6, 4, [(1, 4)], "x\t\n\ny"),
            (1, 4, 4, [(0, 4)], ""),
            (2, 3, 0, [], "a b c"),
        ],
    )
    assert executed_plan(cleaned_df).count("ReusedExchange") == 3


def test_shard_row_order_can_differ_between_levels():
    shard = pa.table(
        {"doc_id": [1, 2, 3], "text": ["a b c", "x", "y z a b"], "shard": [0] * 3}
    )
    requests = substring_dedup._make_request_step(None, 2, n_buckets=1, is_last=True)(
        shard, None
    )
    responses = pa.concat_tables(
        map(
            substring_dedup._make_response_step(is_last=True),
            [requests[:1], requests[1:]],
        )
    )
    cleaned = substring_dedup._make_removal_step(2)(shard.take([1, 2, 0]), responses)
    assert cleaned.sort_by("doc_id")["text"].to_pylist() == [" c", "x", "y z "]


def test_empty_table(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
