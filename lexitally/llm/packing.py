"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. Each task keeps a bounded number of sequences open
and assigns each piece to the tightest fit, so memory usage does not grow with input size.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.repeated_rows import number_duplicate_rows
from lexitally.llm.token_ids import TextEncoder
from lexitally.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slices_by_size,
)

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
_SEQUENCES_PER_TASK = 1 << 36


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    *,
    end_id: int = 0,
    open_sequences: int = 4096,
    batch_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``max_tokens`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``. Longer documents are split into
    pieces of ``max_tokens`` tokens; only the first may be shorter. The result has one row per piece:

    - ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document) and ``length``;
    - ``ids``: the token IDs as unsigned little-endian 32-bit integers;
    - ``sequence_id`` and ``offset``: the assigned sequence and zero-based offset, with no gaps between pieces.

    Documents are repartitioned and sorted first, so task retries are deterministic and each task
    gets a mix of lengths even if entire files contain duplicates or a single source. Every row is
    packed, including those with null IDs, and duplicate rows are distributed across tasks. Null or
    empty text is encoded as just ``end_id``.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only required on the driver.
        open_sequences: Maximum number of open sequences per task. The fullest is closed to make room.
        batch_bytes: Bytes of text to tokenize per batch. Pieces within a batch are packed longest first.
    """
    if min(max_tokens, open_sequences) < 1:
        raise ValueError(
            "packing needs at least one open sequence with room for a token"
        )
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        end_token = np.array([end_id], np.uint32)
        bins = OpenBins(
            max_tokens,
            open_sequences,
            TaskContext.get().partitionId() * _SEQUENCES_PER_TASK,
        )
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], batch_bytes):
                token_ids = [
                    np.concatenate([encoder.encode(text or ""), end_token])
                    for text in batch["text"][row_slice].to_pylist()
                ]
                yield _pack_pieces(
                    _split_into_pieces(
                        batch["doc_id"][row_slice], token_ids, max_tokens
                    ),
                    bins,
                )

    texts = number_duplicate_rows(
        docs.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
    )
    return (
        texts.repartition(*texts.columns)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, lengths)`` training rows.

    ``doc_ids`` and ``lengths`` describe the pieces in order, for masking attention between them.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = [
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    ]
    return (
        pieces.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


class OpenBins:
    """A pool of at most ``limit`` partially filled bins, indexed by free space using a bitset.

    Bit ``f`` is set while an open bin has exactly ``f`` free slots. The best fit for an item is
    the lowest set bit at or above its size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = 0
        self.n_open = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin and return ``(bin_id, offset)``. Ties go to the most recently used bin."""
        if candidate_bits := self._spaces >> size:
            free_space = size + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_space > size:
            if self.n_open == self._limit:
                self._take(_lowest_set_bit(self._spaces))
            self._bins_by_space[free_space - size].append(bin_id)
            self._spaces |= 1 << (free_space - size)
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_tokens: int
) -> dict:
    n_tokens = np.array([len(doc_tokens) for doc_tokens in token_ids])
    n_pieces = -(-n_tokens // max_tokens)
    doc_index = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_tokens
    length = np.minimum(end, max_tokens)
    return {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index.astype(np.int32),
        "start": end - length,
        "length": length,
        "ids": to_binary_array(
            np.concatenate(token_ids, dtype="<u4"), 4 * sizes_to_offsets(length)
        ).cast(pa.binary()),
    }


def _pack_pieces(pieces: dict, bins: OpenBins) -> pa.RecordBatch:
    longest_first = np.argsort(-pieces["length"], kind="stable")
    assignments = np.empty((len(longest_first), 2), np.int64)
    assignments[longest_first] = [
        bins.place(size) for size in pieces["length"][longest_first].tolist()
    ]
    return pa.record_batch(
        pieces | {"sequence_id": assignments[:, 0], "offset": assignments[:, 1]}
    )
