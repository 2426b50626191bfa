"""Substring deduplication: remove every passage that is repeated in a corpus, using window doubling.

A window of words can repeat only if both of its halves do. Short windows are therefore checked first,
and only duplicates are extended to twice their length, level by level, until no candidates remain
or the full window length is reached. A longer duplicate passage is a union of full windows.

Documents are shuffled once, into shards. At each level, a shard sends the fingerprints of its
distinct candidates to buckets, and each bucket responds with one flag per fingerprint: whether
another shard also sent it. Positions are not sent, and even a passage shared by a third of all
documents costs only one fingerprint per window per shard.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.repeated_rows import number_duplicate_rows
from lexitally.llm.words import (
    SPANS_TYPE,
    Spans,
    Words,
    to_binary_array,
    sizes_to_offsets,
    splitmix64_finalize,
)
from lexitally.session import shuffle_partitions

# A message with a negative bucket passes a shard's candidate bitmap on to that shard's next step.
_MESSAGES_SCHEMA = "bucket bigint, shard bigint, payload binary"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, spans {SPANS_TYPE}, text string"
# Odd multipliers of two independent polynomial hashes modulo 2**64.
_ROUTING_BASE = 0xD1342543DE82EF95
_PROOF_BASE = 0xF1357AEA2E62A9C5
_MIN_SHARD_BYTES = 128 << 10
# Fewer buckets give larger messages, while several buckets per task balance the load.
_SHARDS_PER_BUCKET, _BUCKETS_PER_TASK = 4, 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    first_window: int = 9,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove repeated passages from each document and return ``(doc_id, n_words, n_removed, spans, text)``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is
    part of ``window`` consecutive words that also occur elsewhere in the input, even in the same
    document. All occurrences are removed, including the first. ``spans`` lists the maximal removed
    runs as ``first_word`` (zero-based) and ``n_words``. Surrounding whitespace is preserved.

    There is one output row per input row, and ids may be null. Duplicate rows are spread across all
    shards and match each other like any other repeated text. A null text is treated as empty. A
    document is never split across shards.

    There are no false negatives. Full windows are matched by a 64-bit hash within a bucket assigned
    by a second hash, so the false positive probability is below 1e-12 per window at any corpus size.

    Args:
        first_window: Maximum window length at the first level, in words.
        shard_bytes: Average amount of text that a task processes at once. Memory use is about thirty
            times this. For corpora over a terabyte, raise it as far as memory allows: once there are as
            many buckets as words per shard, every fingerprint is shuffled as a separate row.
    """
    lengths = window_lengths(window, first_window)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    n_bytes = texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 0
    n_tasks = shuffle_partitions(docs.sparkSession)
    n_shards = max(
        math.ceil(n_bytes / shard_bytes), min(n_tasks, n_bytes // _MIN_SHARD_BYTES), 1
    )
    n_buckets = max(
        n_shards // _SHARDS_PER_BUCKET, min(n_shards, _BUCKETS_PER_TASK * n_tasks)
    )
    shard = F.pmod(F.xxhash64("doc_id", "text", "repeat_no"), F.lit(n_shards)).alias(
        "shard"
    )
    # Every level reuses the output of this shuffle.
    shards = (
        number_duplicate_rows(texts)
        .select("doc_id", "text", shard)
        .repartition("shard")
    )

    responses = None
    for prev_length, length in zip([None, *lengths], lengths):
        request_step = _make_request_step(
            prev_length, length, n_buckets, is_last=length == window
        )
        requests = _apply_per_shard(shards, responses, request_step, _MESSAGES_SCHEMA)
        responses = requests.groupBy("bucket").applyInArrow(
            _make_response_step(is_last=length == window), _MESSAGES_SCHEMA
        )
    cleaned = _apply_per_shard(
        shards, responses, _make_removal_step(window), _RESULT_SCHEMA
    )
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda total, span: total + span["n_words"]
    )
    return cleaned.select(
        "doc_id", "n_words", n_removed.alias("n_removed"), "spans", "text"
    )


def window_lengths(window: int, first_window: int) -> list[int]:
    """Return the window length at each level, e.g. 9, 18, 35. The halves of an odd window overlap by one word."""
    if min(window, first_window) < 1:
        raise ValueError("a window needs at least one word")
    return (
        [window]
        if window <= first_window
        else [*window_lengths((window + 1) // 2, first_window), window]
    )


def _apply_per_shard(
    shards: DataFrame, responses: DataFrame | None, step: Callable, schema: str
) -> DataFrame:
    if responses is None:
        return shards.groupBy("shard").applyInArrow(
            lambda shard: step(shard, None), schema
        )
    return (
        shards.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(step, schema)
    )


def _make_request_step(
    prev_length: int | None, length: int, n_buckets: int, *, is_last: bool
) -> Callable:
    def build_requests(shard: pa.Table, responses: pa.Table | None) -> pa.Table:
        words = Words(_sort_shard(shard)["text"])
        word_hashes = words.hashes()
        window_hashes = _WindowHashes(word_hashes, _ROUTING_BASE)
        is_candidate = words.remaining() >= length
        if responses is not None:
            is_duplicate = np.zeros(len(words), np.bool_)
            is_duplicate[
                _find_duplicate_windows(window_hashes, prev_length, responses)
            ] = True
            is_candidate &= is_duplicate & np.roll(is_duplicate, prev_length - length)
        starts = np.flatnonzero(is_candidate)
        routing_hashes = window_hashes.at(starts, length)
        if is_last:
            routing_hashes, first_indices = np.unique(routing_hashes, return_index=True)
            fingerprints = _WindowHashes(word_hashes, _PROOF_BASE).at(
                starts[first_indices], length
            )
        else:
            # A hash collision before the last level only adds a candidate, so 32 bits are enough.
            routing_hashes, _ = _unique_with_counts(routing_hashes)
            fingerprints = routing_hashes.astype(np.uint32)
        buckets, sizes = _unique_with_counts((routing_hashes >> 32) * n_buckets >> 32)
        payloads = to_binary_array(
            fingerprints, sizes_to_offsets(sizes) * fingerprints.itemsize
        ).cast(pa.binary())
        messages = {
            "bucket": np.append(buckets.astype(np.int64), ~shard["shard"][0].as_py()),
            "shard": pa.repeat(shard["shard"][0], len(buckets) + 1),
            "payload": pa.concat_arrays(
                [payloads, pa.array([np.packbits(is_candidate).tobytes()])]
            ),
        }
        return pa.table(messages)

    return build_requests


def _make_response_step(*, is_last: bool) -> Callable:
    def build_responses(requests: pa.Table) -> pa.Table:
        if requests["bucket"][0].as_py() < 0:
            return requests
        fingerprints = _decode_payloads(requests, np.uint64 if is_last else np.uint32)
        distinct, n_shards = _unique_with_counts(fingerprints)
        offsets = (
            sizes_to_offsets(pc.binary_length(requests["payload"]).to_numpy())
            // fingerprints.itemsize
        )
        flags = to_binary_array(
            _is_in(fingerprints, distinct[n_shards > 1]), offsets
        ).cast(pa.binary())
        return requests.drop_columns("payload").append_column("payload", flags)

    return build_responses


def _make_removal_step(window: int) -> Callable:
    def remove_duplicate_spans(shard: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _sort_shard(shard)
        words = Words(shard["text"])
        spans = Spans(
            words,
            _find_duplicate_windows(
                _WindowHashes(words.hashes(), _ROUTING_BASE), window, responses
            ),
            window,
        )
        columns = [shard["doc_id"], words.counts, spans.per_text(), spans.cut_out()]
        return pa.table(columns, ["doc_id", "n_words", "spans", "text"])

    return remove_duplicate_spans


def _sort_shard(shard: pa.Table) -> pa.Table:
    # Row order after a shuffle is nondeterministic, but word indices must be stable across levels and retries.
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class _WindowHashes:
    """Prefix sums for computing the polynomial rolling hash of any window of words in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int) -> None:
        powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(word_hashes), pow(base, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return splitmix64_finalize(
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts]
        )


def _find_duplicate_windows(
    window_hashes: _WindowHashes, length: int, responses: pa.Table
) -> np.ndarray:
    """Return the start indices of a level's candidate windows that repeat within this shard or across shards."""
    responses = responses.sort_by("bucket")
    starts = np.flatnonzero(np.unpackbits(_decode_payloads(responses[:1], np.uint8)))
    routing_hashes = window_hashes.at(starts, length)
    # Buckets range-partition the routing hash, so their flags align with its sorted distinct values.
    distinct, counts = _unique_with_counts(routing_hashes)
    return starts[
        _is_in(
            routing_hashes,
            distinct[_decode_payloads(responses[1:], np.bool_) | (counts > 1)],
        )
    ]


def _decode_payloads(messages: pa.Table, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages["payload"].to_numpy()), dtype)


def _unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
