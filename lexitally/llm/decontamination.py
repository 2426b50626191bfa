"""Benchmark decontamination: find and remove benchmark passages so test data does not leak into training.

Each task splits its documents into shards, builds an FM-index over each shard's words and
searches it for all benchmark phrases. The corpus is never shuffled, so duplicates and skewed
sources cost no more than other documents.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.columns import unique_column_name, with_struct_fields
from lexitally.llm.fm_index import NO_SYMBOL, FMIndex
from lexitally.llm.words import (
    SPANS_TYPE,
    Spans,
    Words,
    to_list_array,
    byte_class,
    concat_ranges,
    slices_by_size,
)
from lexitally.sources.scratch import IterationState

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_ABSENT_WORD = NO_SYMBOL + 1
_FIRST_WORD = NO_SYMBOL + 2


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the passages it shares with a benchmark's ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    A phrase is an n-gram of ``window`` words from an item, or the whole item if it is shorter.
    A document word is matched if it falls within any occurrence of a phrase. Adds these columns:

    - ``n_words`` and ``n_hit``: the document's total and matched word counts;
    - ``spans``: the maximal runs of matched words, each as a zero-based ``first_word`` and ``n_words``;
    - ``item_ids``: the distinct ids of the matching items, as sorted strings;
    - ``clean_text``: the text with those spans removed.

    Each row is processed independently, regardless of its id. Null text has no words and stays null.
    Items with no words match nothing; items with a null id still match but are omitted from ``item_ids``.

    Args:
        shard_bytes: Bytes of text to index at a time. A longer document is still indexed whole.
        block_bytes: Bytes of the benchmark to send to the tasks at a time. A larger benchmark
            is searched block by block, with one pass over the corpus per block.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    temp_name = unique_column_name(docs, "found")
    matches = F.col(temp_name)
    text = F.col("text")
    state = IterationState()
    no_matches = F.struct(
        F.array().cast(SPANS_TYPE).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    annotated = docs.withColumn(temp_name, no_matches)
    for block_no, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = _make_search_udf(_PhraseIndex(items, window), shard_bytes)
        previous = state.keep(annotated) if block_no else annotated
        annotated = previous.withColumn(
            temp_name, search_udf(text, matches["spans"], matches["item_ids"])
        )
    n_hit = F.aggregate(
        matches["spans"],
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["n_words"],
    )
    result = F.struct(
        matches["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        matches["spans"].alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact(matches["item_ids"]))).alias(
            "item_ids"
        ),
        F.coalesce(matches["clean_text"], text).alias("clean_text"),
    )
    return with_struct_fields(annotated, result).drop(temp_name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_benchmark_passages`` finds no matches."""
    annotated = find_benchmark_passages(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return annotated.filter(F.col("n_hit") == 0).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks of about ``block_bytes``, collecting one block at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text").isNotNull()
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block_no in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_no
        ).distinct().toArrow()


class _PhraseIndex:
    """The distinct phrases of a benchmark block, encoded as rows of word ids and mapped to their source items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"], _WORD_BYTES)
        encoded = words.lower_cased().dictionary_encode()
        n_phrases = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        starts = concat_ranges(words.word_bounds[:-1], n_phrases)
        word_ids = np.pad(encoded.indices.to_numpy() + 1, (0, window))
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, window)[starts]
        ngrams[np.arange(window) >= words.remaining()[starts, None]] = 0
        self._rows, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        packed_pairs = np.unique((phrase_ids.ravel() << 32) | words.text_of(starts))
        self._holders = to_list_array(
            pa.array(packed_pairs & 0xFFFFFFFF), packed_pairs >> 32, len(self._rows)
        )
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.lengths = np.count_nonzero(self._rows, axis=1)

    def in_symbols_of(self, shard_vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the phrases using the symbols of a shard's index."""
        word_ids = (
            pc.index_in(shard_vocabulary, self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        symbols = np.full(len(self._vocabulary) + 1, _ABSENT_WORD, np.int32)
        symbols[word_ids] = np.arange(len(word_ids)) + _FIRST_WORD
        symbols[0] = NO_SYMBOL
        return symbols[self._rows]

    def items_found(
        self, text_indices: np.ndarray, phrase_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (text index, phrase id) pairs to distinct (text index, item id) pairs."""
        pairs = np.unique((text_indices << 32) | phrase_ids)
        item_lists = self._holders.take(pairs & 0xFFFFFFFF)
        pairs = np.unique(
            (pairs[_parent_indices(item_lists)] >> 32 << 32)
            | item_lists.flatten().to_numpy()
        )
        return pairs >> 32, self._item_ids.take(pairs & 0xFFFFFFFF)


def _make_search_udf(phrases: _PhraseIndex, shard_bytes: int) -> Callable[..., Column]:
    @F.arrow_udf(
        f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
    )
    def search_shards(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        shards = slices_by_size(texts, shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(phrases, texts[rows], spans[rows], item_ids[rows])
                for rows in shards
            ]
        )

    # Mark the UDF nondeterministic so that predicate pushdown on its result does not run the search twice.
    return search_shards.asNondeterministic()


def _search_shard(
    phrases: _PhraseIndex, texts: pa.Array, prev_spans: pa.Array, prev_ids: pa.Array
) -> pa.Array:
    """Search one shard and merge the matches with those from previous benchmark blocks."""
    words = Words(texts, _WORD_BYTES)
    encoded = words.lower_cased().dictionary_encode()
    index = FMIndex(
        encoded.indices.to_numpy() + _FIRST_WORD, len(encoded.dictionary) + _FIRST_WORD
    )
    phrase_ids, starts = index.find(phrases.in_symbols_of(encoded.dictionary))
    in_same_text = words.text_of(starts) == words.text_of(
        starts + phrases.lengths[phrase_ids] - 1
    )
    phrase_ids = phrase_ids[in_same_text]
    starts = starts[in_same_text]

    prev_starts, prev_lengths = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    spans = Spans(
        words,
        np.concatenate(
            [starts, words.word_bounds[_parent_indices(prev_spans)] + prev_starts]
        ),
        np.concatenate([phrases.lengths[phrase_ids], prev_lengths]),
    )
    text_indices, item_ids = phrases.items_found(words.text_of(starts), phrase_ids)
    text_indices = np.concatenate([text_indices, _parent_indices(prev_ids)])
    item_ids = pa.concat_arrays([item_ids, prev_ids.flatten().cast(pa.string())]).take(
        np.argsort(text_indices)
    )

    span_lists = spans.per_text()
    # Return null for unchanged text to avoid serializing it back to the JVM.
    clean_texts = pc.if_else(
        pc.greater(span_lists.value_lengths(), 0), spans.cut_out(), None
    )
    fields = [
        words.counts,
        span_lists,
        to_list_array(item_ids, np.sort(text_indices), len(texts)),
        clean_texts,
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "spans", "item_ids", "clean_text"]
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()
