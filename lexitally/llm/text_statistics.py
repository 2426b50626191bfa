"""Language-agnostic, document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName
from lexitally.llm.words import Words, byte_class, splitmix64_finalize, slices_by_size

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_not_led_by_a_letter",
    "words_equal_to_the_next",
    "commonest_word",
    "repeated_words",
    "repeated_word_triples",
)

_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "punctuation": byte_class(rb"""[.,;:?'"()-]"""),
    "symbols": byte_class(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
_LETTERS = np.frombuffer(byte_class(rb"[A-Za-z\x80-\xFF]"), np.bool_)
_TEXT_INDEX_BITS = 21


def text_statistics(text: ColumnOrName) -> Column:
    """Compute the ``STATISTICS`` of a text as a float array. All are zero if the text is null or has no words.

    The first three are log-scaled. The rest are fractions of the text's bytes or words, with a
    square root transform to make small fractions easier to distinguish.
    """

    @F.arrow_udf("array<float>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_statistics(Words(texts[rows]))
            for rows in slices_by_size(texts, 1 << _TEXT_INDEX_BITS)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(chunks, axis=None, dtype=np.float32)
        )

    return compute_batch_statistics(text)


def _compute_statistics(words: Words) -> np.ndarray:
    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), words.word_bounds)
        ) / np.maximum(words.counts, 1)

    data = np.frombuffer(words.data, np.uint8)
    lengths = words.ends - words.starts
    remaining = words.remaining()
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    n_bytes = np.bincount(text_indices, lengths, len(words.counts))
    hashes = words.hashes()
    trigram_hashes = np.where(
        remaining >= 3,
        splitmix64_finalize(splitmix64_finalize(hashes) + np.roll(hashes, -1))
        + np.roll(hashes, -2),
        0,
    )
    is_duplicate = _sort_and_flag_duplicates(hashes, text_indices)
    run_starts = np.flatnonzero(~is_duplicate)
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_repeats,
        text_indices[run_starts],
        np.diff(run_starts, append=len(words)) - 1,
    )

    fractions = {
        name: count_bytes(np.frombuffer(words.data.translate(lookup_table), np.bool_))
        / np.maximum(n_bytes, 1)
        for name, lookup_table in _BYTE_CLASSES.items()
    } | {
        "short_words": compute_word_fraction(lengths <= 3),
        "words_not_led_by_a_letter": compute_word_fraction(
            ~_LETTERS[data[words.starts]]
        ),
        "words_equal_to_the_next": compute_word_fraction(
            (hashes == np.roll(hashes, -1)) & (remaining > 1)
        ),
        "commonest_word": max_repeats / np.maximum(words.counts, 1),
        "repeated_words": compute_word_fraction(is_duplicate),
        # The last two words of a text do not start a trigram. Their zero placeholders sort first and are skipped.
        "repeated_word_triples": compute_word_fraction(
            _sort_and_flag_duplicates(trigram_hashes, text_indices)
            & (words.counts[text_indices] - remaining >= 2)
        ),
    }
    features = {name: np.sqrt(fraction) for name, fraction in fractions.items()} | {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(n_bytes / np.maximum(words.counts, 1)),
        "log_words_per_line": np.log1p(words.counts / count_bytes(data == ord("\n"))),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _sort_and_flag_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Sort the hashes within each text and flag those that equal the previous hash."""
    keys = np.sort(
        (text_indices.view(np.uint64) << (64 - _TEXT_INDEX_BITS))
        | (hashes >> _TEXT_INDEX_BITS)
    )
    is_duplicate = np.zeros(len(keys), np.bool_)
    is_duplicate[1:] = keys[1:] == keys[:-1]
    return is_duplicate
