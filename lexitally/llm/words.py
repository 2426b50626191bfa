"""Tokenize a batch of texts into NumPy arrays of word offsets. Runs inside Python workers."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split an array into slices of similar byte size. A slice may exceed ``max_bytes`` by less than its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    total_bytes = max(int(sizes.sum()), 1)
    slice_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the segments of ``data`` between consecutive 64-bit offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into ``n_lists`` lists by their zero-based parent indices, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class Words:
    """The words of a batch of texts, indexed from 0 across the batch. A null text has no words.

    Attributes:
        data: The texts in UTF-8, each followed by a line feed.
        text_bounds: The start offset of each text in ``data``, followed by the end offset of the last one.
        starts, ends: The start and end offsets of each word in ``data``.
        word_bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NOT_WHITE_SPACE
    ) -> None:
        encoded = encode_utf8(texts)
        self.data = b"\n".join([*encoded, b""])
        self.text_bounds = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        in_word = np.frombuffer(self.data.translate(word_bytes), np.bool_)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.word_bounds = np.searchsorted(self._edges, self.text_bounds) // 2
        self.counts = np.diff(self.word_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.word_bounds, word_indices, side="right") - 1

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.word_bounds[1:], self.counts) - np.arange(len(self))

    def lower_cased(self) -> pa.Array:
        """Return the bytes of each word, with ASCII letters lower-cased."""
        words_and_separators = to_binary_array(
            self.data.lower(), np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_bounds = sizes_to_offsets(n_chunks)
        offsets = np.repeat(self.starts - 8 * chunk_bounds[:-1], n_chunks) + np.arange(
            0, 8 * chunk_bounds[-1], 8
        )
        bytes_left = (np.repeat(self.ends, n_chunks) - offsets).view(np.uint64)
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))[
            offsets
        ]
        # The shift discards any bytes past the end of the word.
        chunks <<= 64 - 8 * np.minimum(bytes_left, 8)
        return np.add.reduceat(
            splitmix64_finalize(chunks + bytes_left * 0x9E3779B97F4A7C15),
            chunk_bounds[:-1],
        )


class Spans:
    """Spans of words to remove. Overlapping or adjacent spans within one text are merged."""

    def __init__(
        self, words: Words, starts: np.ndarray, lengths: np.ndarray | int
    ) -> None:
        order = np.argsort(starts, kind="stable")
        max_ends = np.maximum.accumulate((starts + lengths)[order])
        starts = starts[order]
        text_indices = words.text_of(starts)
        is_new_span = np.ones(len(starts), np.bool_)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        self._words = words
        self._texts = text_indices[is_new_span]
        self._firsts = starts[is_new_span]
        self._ends = max_ends[np.roll(is_new_span, -1)]

    def per_text(self) -> pa.Array:
        """Return each text's sorted spans as ``SPANS_TYPE``, with word indices starting at 0 in each text."""
        fields = [
            self._firsts - self._words.word_bounds[self._texts],
            self._ends - self._firsts,
        ]
        spans = pa.StructArray.from_arrays(fields, ["first_word", "n_words"])
        return to_list_array(spans, self._texts, len(self._words.counts))

    def cut_out(self) -> pa.Array:
        """Return each text with its spans removed. Surrounding separators are kept, so no words are joined."""
        words = self._words
        starts = words.starts[self._firsts]
        ends = words.ends[self._ends - 1]
        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        keep_mask[words.text_bounds[1:] - 1] = False
        text_sizes = np.diff(words.text_bounds) - 1
        np.subtract.at(text_sizes, self._texts, ends - starts)
        cleaned_texts = to_binary_array(
            np.frombuffer(words.data, np.uint8)[keep_mask], sizes_to_offsets(text_sizes)
        )
        return cleaned_texts.cast(pa.binary()).view(pa.string())
