import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexitally.llm.packing import OpenBins, assemble_sequences, pack_documents
from lexitally.llm.token_ids import TextEncoder
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df


@settings(deadline=None)
@given(st.lists(st.integers(1, 12)), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(sizes, max_open_bins):
    bins, used, open_bins = OpenBins(12, max_open_bins), [], []
    for size in sizes:
        best_bin = max(
            (i for i in reversed(open_bins) if used[i] + size <= 12),
            key=used.__getitem__,
            default=len(used),
        )
        used += [0] * (best_bin == len(used))
        assert bins.place(size) == (best_bin, used[best_bin])
        used[best_bin] += size
        open_bins = [i for i in open_bins if i != best_bin]
        if used[best_bin] < 12:
            if len(open_bins) == max_open_bins:
                open_bins.remove(max(reversed(open_bins), key=used.__getitem__))
            open_bins.append(best_bin)
        assert bins.n_open == len(open_bins) <= max_open_bins


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(vocabulary, name):
    path = Path(os.path.dirname(vocabulary), name)
    rng = random.Random(0)
    encoder = TextEncoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        generate_prose(rng, 2000),
        "".join(map(chr, range(0x3100))),
    ]
    texts += [
        "".join(rng.choices([*"ab1's \n\t\x85\u2003é中.", "<|endoftext|>"], k=30))
        for _ in range(300)
    ]
    for text in [*texts, " " * 1_100_000 + "a"]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sequences_contain_every_token_once_and_are_densely_packed(spark, vocabulary):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = [generate_prose(rng, rng.randrange(1, 60)) for _ in range(200)] + [
        generate_prose(rng, 14)
    ] * 100
    texts += [
        *EDGE_CASE_TEXTS,
        *("a" + " a" * (n_tokens - 2) for n_tokens in (63, 64, 65, 128)),
    ]
    chunks = pack_documents(
        with_conflicting_columns(make_docs_df(spark, texts), "piece"), vocabulary, 64
    ).collect()

    by_doc = defaultdict(list)
    by_sequence = defaultdict(bytes)
    for row in sorted(chunks, key=lambda row: row.piece):
        assert (row.start, 4 * row.length) == (len(by_doc[row.doc_id]), len(row.ids))
        assert row.length == 64 or row.piece == 0
        by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert by_doc == dict(enumerate(expected))
    assert len(chunks) == sum(math.ceil(len(token_ids) / 64) for token_ids in expected)

    for row in sorted(chunks, key=lambda row: row.offset):
        assert (
            4 * row.offset == len(by_sequence[row.sequence_id]) <= 4 * (64 - row.length)
        )
        by_sequence[row.sequence_id] += row.ids
    assert len(by_sequence) <= 1.02 * sum(map(len, expected)) / 64

    reversed_df = make_df(spark, DOCS_SCHEMA, list(enumerate(texts))[::-1])
    sequences = assemble_sequences(
        pack_documents(reversed_df, vocabulary, 64)
    ).collect()
    assert {row.sequence_id: row.ids for row in sequences} == by_sequence
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences)


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    chunks_df = pack_documents(
        make_df(spark, DOCS_SCHEMA, [(1, "a"), (1, "a"), (None, None)]), vocabulary
    )
    assert_rows_equal(
        chunks_df.select("doc_id", "length", "offset"),
        [(1, 2, 0), (1, 2, 2), (None, 1, 4)],
    )


def test_empty_table(spark, vocabulary):
    assert pack_documents(make_docs_df(spark, []), vocabulary).collect() == []
