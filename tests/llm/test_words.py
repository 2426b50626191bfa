"""Test the executor-side array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lexitally.llm.words import Spans, Words, slices_by_size

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAé\x00 \n\x0b", max_size=30), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_whitespace_tokenization(texts):
    expected = [(text or "").encode().split() for text in texts]
    flat_words = [word for doc_words in expected for word in doc_words]
    words = Words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.lower_cased().to_pylist() == [word.lower() for word in flat_words]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_slices_cover_all_texts_and_split_at_max_bytes(texts, max_bytes):
    batches = [
        texts[row_slice]
        for row_slice in slices_by_size(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in batch[:-1]) < max_bytes
        for batch in batches
    )


def test_spans_merge_within_a_text_but_not_across_texts():
    spans = Spans(
        Words(pa.array(["a b c d e", "f g, h", None])),
        np.array([5, 3, 1, 2]),
        np.array([2, 2, 2, 1]),
    )
    merged = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in spans.per_text().to_pylist()
    ]
    assert merged == [[(1, 4)], [(0, 2)], []]
    assert spans.cut_out().to_pylist() == ["a ", " h", ""]
